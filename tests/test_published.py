"""Jobs that write files return the same rows as the plain query and leave complete outputs."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from trendlines.plans import deletions, hashtags, history, published
JOBS = sorted(name for name, value in vars(published).items()
              if not name.startswith("_") and getattr(value, "__module__", None) == published.__name__)


def test_plain_call_leaves_files(spark, data_root):
    ranked = published.trending_hashtags(spark, f"{data_root}/sf0.001")
    out = ranked.inputFiles()[0].rpartition("/rankings/")[0].removeprefix("file://")
    for name in ("hashtags.csv", "hashtags-10.csv", "hashtags-20.csv"):
        lines = open(sorted(glob.glob(f"{out}/csv/{name}/part-*.csv"))[0], encoding="utf-8").readlines()
        assert lines[0] == "Timestamp,Object,Count,Window Length\n" and len(lines) > 1


def test_existing_outputs_are_kept(spark, data_root, scratch):
    published.validate_rank_updates(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    with pytest.raises(Exception, match="(?i)already exists"):
        published.validate_rank_updates(spark, f"{data_root}/sf0.001", f"{scratch}/out")


def _lines(spark, *documents):
    """Feed lines made up for a test; each document comes with its line id."""
    rows = [(i, dt.datetime(2024, 3, 9), json.dumps(d) if isinstance(d, dict) else d) for i, d in documents]
    return spark.createDataFrame(rows, "line_id long, received_at timestamp, line string")


def _post(id_, text="#a @b"):
    return {"id": id_, "text": text, "user": {"name": "Ada", "screen_name": "ada"}, "created_at": "Sat Mar 09 22:30:01 +0000 2024"}


def test_deleted_posts_stay_away(spark, scratch):
    def ids(batch):
        return {(r["line_id"], r["post_id"]) for r in deletions.store_feed(spark, batch, scratch, buckets=4).collect()}

    first = _lines(spark, (1, _post(10)), (2, _post(11)), (3, _post(None)), (4, _post(2 ** 63)), (5, _post("12")),
                   (6, {"delete": {"status": {"id": 12}}}), (7, {"delete": 5}), (8, None), (9, "{"), (10, _post(10)))
    for _ in range(2):  # repeating a batch changes nothing
        assert ids(first) == {(1, 10), (2, 11), (3, None), (4, None), (5, None), (10, 10)}
    second = _lines(spark, (20, {"delete": {"status": {"id": 10}}}), (21, _post(12)), (22, _post(13)))
    for _ in range(2):
        assert {line for line, _ in ids(second)} == {2, 3, 4, 5, 22}
    entities = spark.read.parquet(f"{scratch}/entities")
    assert entities.where("post_id in (10, 12)").count() == 0 and entities.where("post_id = 11").count() == 4
    assert {r["post_id"] for r in spark.read.parquet(f"{scratch}/deleted").collect()} == {10, 12}


def test_nothing_to_store(spark, scratch):
    empty = _lines(spark, (1, _post(1))).limit(0)
    for _ in range(2):
        assert deletions.store_feed(spark, empty, scratch).count() == 0


def test_ranking_files_over_midnights(spark):
    # Made-up lines: a clock that passes midnight twice, a hashtag with commas, broken ends of lines.
    opened = dt.datetime(2024, 3, 9, 23, 59, 58, 900_000)
    texts = ["Timestamp,Object,Count,Window Length", "23:59:58,A,B,3,5", "23:59:57,,4,5", "00:00:01,NA,007,5", "00:00:01,x,5", "24:00:00,x,1,5",
             "00:00:00,\",1,5", "12:00:00,x,99999999999999999999,5", "12:00:00,x,1,10", "00:00:00,x,1,5", "12:00:0"]
    rows = [(i, 1, "hashtags.csv", opened, line) for i, line in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id long, run_id long, file_name string, opened_at timestamp, line string")
    day = dt.datetime(2024, 3, 9)

    def at(days, clock):
        return day + dt.timedelta(days=days) + dt.timedelta(seconds=clock)

    want = [(1, at(0, 86_398), "A,B", 3), (2, at(1, 86_397), "", 4), (3, at(2, 1), "NA", 7), (6, at(3, 0), '"', 1), (9, at(3, 0), "x", 1)]
    for stretch in (1, 3, 100):
        found = history.dated_ranking_lines(lines, stretch).orderBy("line_id").selectExpr("line_id", "string(time) AS time", "obj", "count").collect()
        assert [tuple(r) for r in found] == [(i, str(t), o, n) for i, t, o, n in want]
    assert sorted(r["line_id"] for r in history.broken_ranking_lines(lines).collect()) == [4, 5, 7, 8, 10]
