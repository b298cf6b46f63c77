"""Sources, sinks and delivery handling on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from trendlines.operators import deliveries
from trendlines.plans import hashtags
from trendlines.plans.history import read_history_csv, write_history_csv
from trendlines.sources import feed

UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


HISTORY = [  # line_id, run_id, file_name, clock_time, obj, count, window_minutes
    (1, 0, "hashtags-20.csv", "23:59:00", "007", 5, 20),
    (2, 0, "hashtags-20.csv", "23:59:00", "NA", 4, 20),
    (3, 0, "hashtags-20.csv", "23:59:00", 'A"B', 3, 20),
    (4, 0, "hashtags-20.csv", "23:59:00", "", 2, 20),
    (5, 0, "hashtags-20.csv", "23:59:00", "GO,", 1, 20),
    (6, 0, "hashtags-20.csv", "00:00:00", "NA", 9, 20),
    (7, 0, "hashtags-20.csv", None, " pad ", None, 20),
    (8, 0, "hashtags-20.csv", "00:00:02", "#X", 3, 20),
    (9, 1, "hashtags.csv", "01:00:00", "line\nbreak", 7, 5),
]
HISTORY_SCHEMA = ("line_id long, run_id long, file_name string, clock_time string, obj string, "
                  "count long, window_minutes int")


def test_history_csv_round_trip_keeps_every_value(spark, scratch):
    rows = spark.createDataFrame(HISTORY, HISTORY_SCHEMA)
    write_history_csv(rows, f"{scratch}/csv")
    back = read_history_csv(spark, f"{scratch}/csv").collect()
    got = sorted((r["run_id"], r["file_name"], r["line_no"], r["clock_time"], r["obj"], r["count"],
                  r["window_minutes"]) for r in back)
    want = []
    for run in (0, 1):
        mine = [h for h in HISTORY if h[1] == run]
        want += [(h[1], h[2], i + 1, h[3], h[4], h[5], h[6]) for i, h in enumerate(mine)]
    assert got == sorted(want)
    files = glob.glob(f"{scratch}/csv/run_id=0/file_name=hashtags-20.csv/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.startswith("Timestamp,Object,Count,Window Length\n23:59:00,007,5,20\n23:59:00,NA,4,20\n")
    assert '23:59:00,"A""B",3,20\n23:59:00,"",2,20\n23:59:00,"GO,",1,20\n' in text


def test_trending_csv_lines_quote_only_when_needed(spark):
    ranked = spark.createDataFrame(
        [(5, at(60), 1, "GO,", 3), (10, at(60), 1, "", 2), (20, at(120), 1, "NA", 1),
         (20, at(120), 2, 'A"B', 1)],
        "window_minutes int, window_end timestamp, rank int, hashtag string, count long")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = sorted(tuple(r) for r in hashtags.ranking_csv_lines(ranked)
                 .select("file_name", "line").collect())
    assert got == sorted([("hashtags.csv", '00:01:00,"GO,",3,5'), ("hashtags-10.csv", '00:01:00,"",2,10'),
                          ("hashtags-20.csv", "00:02:00,NA,1,20"),
                          ("hashtags-20.csv", '00:02:00,"A""B",1,20')])


def test_trending_csv_folders_read_back(spark, scratch):
    ranked = spark.createDataFrame(
        [(5, at(60), 1, "GO,", 3), (5, at(60), 2, "", 2), (5, at(120), 1, "NA", 1)],
        "window_minutes int, window_end timestamp, rank int, hashtag string, count long")
    hashtags.write_trending_csv(ranked, scratch)
    from trendlines.sources.csvfiles import read_ranking_csv
    back = read_ranking_csv(spark, f"{scratch}/hashtags.csv").collect()
    assert sorted(r["Object"] for r in back) == ["", "GO,", "NA"]
    assert os.path.isdir(f"{scratch}/hashtags-20.csv")


# Feed lines: a status, each notice kind, an incomplete status and broken lines.
FEED = [
    '{"created_at":"Mon Jan 01 23:00:05 +0000 2024","text":"hi @bob #Go","retweet_count":3,'
    '"user":{"name":"Ann Lee","screen_name":"ann"}}',
    '{"delete":{"status":{"id":1}}}',
    '{"limit":{"track":5}}',
    '{"scrub_geo":{"user_id":1}}',
    '{"warning":{"code":"FALLING_BEHIND"}}',
    '{"text":',
    "",
    "   ",
    "﻿",
    "<html>503</html>",
    '{"text":"no user"}',
    '{"created_at":"2024-01-01T23:00:00Z","text":"x \\u00e9","user":{"name":"B"}}',
    '{"a":1} trailing',
    '{"created_at":"Tue Jan 01 23:00:05 +0000 2024","text":"wrong weekday","user":{"name":"C"}}',
]
KINDS = ["status", "delete", "limit", "scrub_geo", "warning", "malformed", "malformed", "malformed",
         "malformed", "malformed", "incomplete", "status", "malformed", "status"]


def test_feed_triage_and_ingest(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = spark.createDataFrame([(i, at(i), line) for i, line in enumerate(FEED)],
                                  "line_id long, received_at timestamp, line string")
    kinds = {r["line_id"]: r["kind"] for r in feed.triage(lines).collect()}
    assert [kinds[i] for i in range(len(FEED))] == KINDS
    posts, quarantine = feed.split_feed(lines)
    got = {r["line_id"]: r for r in posts.collect()}
    assert set(got) == {0, 11, 13}
    first = got[0]
    assert (first["username"], first["screen_name"], first["text"], first["retweet_count"]) == (
        "Ann Lee", "ann", "hi @bob #Go", 3)
    assert first["ts"] == dt.datetime(2024, 1, 1, 23, 0, 5, tzinfo=UTC).astimezone().replace(tzinfo=None)
    assert got[11]["ts"] is None and got[11]["text"] == "x é"
    assert got[13]["ts"] is None
    assert quarantine.count() == len(FEED) - 3


def test_latest_delivery_wins_and_merge_is_idempotent(spark):
    rows = [(1, "a", "h", "t", at(0), at(10), 1), (1, "a", "h", "t", at(0), at(20), None),
            (1, "a", "h", "t", at(0), at(20), 5), (2, "b", "h", "t", at(5), at(6), None)]
    schema = ("post_id long, username string, screen_name string, text string, "
              "created_at timestamp, received_at timestamp, retweet_count long")
    df = spark.createDataFrame(rows, schema)
    table = deliveries.latest_deliveries(df)
    got = {r["post_id"]: r["retweet_count"] for r in table.collect()}
    assert got == {1: 5, 2: None}
    again = deliveries.merge_deliveries(table, df)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_late_posts_equal_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        created = 1000 + i * 3 + rnd.choice([0, 0, 0, -700, -2000, 5])
        received = 1000 + i * 3 + rnd.choice([0, 1, 1, 2])
        rows.append((i, at(created), at(received)))
    df = spark.createDataFrame(rows, "post_id long, created_at timestamp, received_at timestamp")
    got = sorted((r["post_id"], r["delay_s"]) for r in deliveries.late_posts(df, 600, 4).collect())
    want = []
    for pid, c, r in rows:
        earlier = [c2 for _, c2, r2 in rows if r2 < r]
        if earlier and c < max(earlier) - dt.timedelta(seconds=600):
            want.append((pid, int((max(earlier) - c).total_seconds())))
    assert got == sorted(want)


def test_post_table_merge_is_idempotent(spark, scratch):
    from trendlines.plans.posts import merge_into_post_table
    schema = ("post_id long, username string, screen_name string, text string, "
              "created_at timestamp, received_at timestamp, retweet_count long")
    first = spark.createDataFrame([(1, "a", "h", "t", at(0), at(10), 1),
                                   (2, "b", "h", "t", at(5), at(6), None)], schema)
    later = spark.createDataFrame([(1, "a", "h", "t", at(0), at(20), 4),
                                   (1, "a", "h", "t", at(0), at(5), 9),
                                   (3, "c", "h", "t", at(7), at(8), 0)], schema)
    table = f"{scratch}/posts"
    merge_into_post_table(spark, table, first, f"{scratch}/stage1", buckets=4)
    merge_into_post_table(spark, table, later, f"{scratch}/stage2", buckets=4)
    once = sorted((r["post_id"], r["retweet_count"]) for r in spark.read.parquet(table).collect())
    merge_into_post_table(spark, table, later, f"{scratch}/stage3", buckets=4)
    merge_into_post_table(spark, table, first, f"{scratch}/stage4", buckets=4)
    twice = sorted((r["post_id"], r["retweet_count"]) for r in spark.read.parquet(table).collect())
    assert once == twice == [(1, 4), (2, None), (3, 0)]


def test_backfill_replaces_only_its_range(spark, scratch, data_root):
    from trendlines.sources.tables import read_posts
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = f"{data_root}/sf0.001"
    posts = read_posts(spark, folder)
    table = f"{scratch}/rankings"
    full = hashtags.rank_trending_hashtags(posts)
    # Stored rankings made up for the test: every count doubled, so replaced rows show.
    stored = full.withColumn("count", F.col("count") * 2)
    lo, hi = "2024-03-09 23:30:00", "2024-03-10 00:30:00"
    hashtags.store_backfill(spark, stored, table, "2000-01-01 00:00:00", "2100-01-01 00:00:00",
                            f"{scratch}/stage0")
    for i in (1, 2):
        hashtags.store_backfill(spark, hashtags.backfill_range(posts, lo, hi), table, lo, hi,
                                f"{scratch}/stage{i}")
    got = spark.read.parquet(table).drop("day")
    inside = (F.col("window_end") >= F.to_timestamp(F.lit(lo))) & (F.col("window_end") < F.to_timestamp(F.lit(hi)))
    want = full.where(inside).unionByName(stored.where(~inside))
    assert sorted(map(tuple, got.select(*full.columns).collect())) == sorted(map(tuple, want.collect()))


def test_read_statuses_from_json_lines(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    path = f"{scratch}/feed"
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w", encoding="utf-8") as f:
        f.write("\n".join(FEED[:6]) + "\n")
    lines = feed.read_statuses(spark, path)
    assert lines.count() == 6
    posts = feed.project_posts(feed.keep_statuses(feed.classify_lines(lines))).collect()
    assert [(p["username"], p["text"], p["retweet_count"]) for p in posts] == [("Ann Lee", "hi @bob #Go", 3)]
    by_handle = feed.project_posts(feed.keep_statuses(feed.classify_lines(lines)), author="screen_name")
    assert by_handle.first()["username"] == "ann"


def test_assign_time_modes(spark):
    from trendlines.streaming.clock import assign_time
    df = spark.createDataFrame([(1, at(0))], "post_id long, created_at timestamp")
    assert assign_time(df).first()["created_at"] == at(0).astimezone().replace(tzinfo=None)
    arrived = assign_time(df, "arrival").first()["created_at"]
    assert arrived.year >= 2024
    import pytest
    with pytest.raises(ValueError):
        assign_time(df, "wall")


def test_intermediate_tables_round_trip_under_the_checkpoint_folder(spark):
    from trendlines.session import materialize, shared_dir, write_table

    rows = [("a", 1, dt.datetime(2024, 1, 1, 0, 0, 1)), ("a", 1, dt.datetime(2024, 1, 1, 0, 0, 1)),
            (None, None, None), ("é #x", -5, dt.datetime(1999, 12, 31, 23, 59, 59))]
    df = spark.createDataFrame(rows, "k string, n long, ts timestamp")
    for stored in (write_table(df, "round-trip"), materialize(df)):
        assert sorted(stored.collect(), key=repr) == sorted(df.collect(), key=repr)
        files = stored.inputFiles()
        assert files and all(shared_dir(spark).split(":", 1)[-1] in f for f in files)
    empty = write_table(df.where(F.lit(False)), "empty")
    assert empty.collect() == [] and empty.columns == df.columns


def test_lines_are_classified_strictly(spark):
    # Made-up lines, each with the kind it must get.
    user = '"user":{"name":"x"}'
    cases = [('{"text":1,%s}' % user, "incomplete"), ('{"text":{},%s}' % user, "incomplete"), ('{"delete":null}', "delete"),
             ('{"text":"a","user":"x"}', "incomplete"), ('{"text":"a","user":["x"]}', "incomplete"),
             ('{"text":"a","retweet_count":"3",%s}' % user, "status"), ('{"text":"a","retweet_count":1.5,%s}' % user, "status"),
             ('{"text":"a",%s} {"b":1}' % user, "malformed"), ('{"text":"a",%s} x}' % user, "malformed"), ('{"a":1},{"b":2}', "malformed"),
             ("{'text':'a'}", "malformed"), ("", "malformed"), ("\ufeff", "malformed"), ("[1]", "malformed"), ('{"text":', "malformed"),
             (None, "malformed"), (' {"limit":{},"warning":1} ', "limit"), ('{"text":null,%s}' % user, "incomplete"), ("{}", "incomplete")]
    lines = spark.createDataFrame([(i, at(0), c[0]) for i, c in enumerate(cases)], "line_id long, received_at timestamp, line string")
    got = {r["line_id"]: r["kind"] for r in feed.triage(lines).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_landed_feed_is_ingested_stopped_and_resumed(spark, scratch):
    from trendlines.streaming import ingest
    os.makedirs(f"{scratch}/feed")
    for n in range(2):
        with open(f"{scratch}/feed/part-{n}.json", "w", encoding="utf-8") as f:
            f.write("\n".join(FEED[:6]) + "\n")
        ingest.run_ingest(feed.read_statuses(spark, f"{scratch}/feed", streaming=True), f"{scratch}/out", f"{scratch}/checkpoint")
        posts = ingest.ingested_posts(spark, f"{scratch}/out")
        assert posts.count() == posts.select("line_id").distinct().count() == n + 1


def test_merge_keeps_rows_with_more_columns_and_after_a_stop(spark, scratch):
    import shutil
    from trendlines.plans.posts import merge_into_post_table
    schema = ("post_id long, username string, screen_name string, text string, "
              "created_at timestamp, received_at timestamp, retweet_count long")
    rows = lambda ids: spark.createDataFrame([(i, "a", "h", "t", at(0), at(10), 1) for i in ids], schema)
    table, staging = f"{scratch}/posts", f"{scratch}/staging"
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(4)).cast("int").alias("bucket")
    rows(range(50)).withColumn("extra", F.lit("kept")).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(table)
    merge_into_post_table(spark, table, rows(range(40, 60)), staging, buckets=4)
    assert spark.read.parquet(table).count() == 60
    assert spark.read.parquet(table).where("extra = 'kept'").count() >= 40
    # As if the run had stopped after removing a bucket and before noting that all are in place.
    shutil.rmtree(f"{table}/bucket=1")
    shutil.rmtree(f"{staging}/in-place")
    merge_into_post_table(spark, table, rows([1]), staging, buckets=4)
    assert spark.read.parquet(table).count() == 60


def test_backfill_of_an_emptied_range(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = spark.createDataFrame([(5, at(0), 1, "A", 3), (5, at(90_000), 1, "B", 3)],
                                 "window_minutes int, window_end timestamp, rank int, hashtag string, count long")
    store = lambda df, n: hashtags.store_backfill(spark, df, f"{scratch}/table", "1960-01-01", "2100-01-01" if n == 0 else str(at(60))[:19], f"{scratch}/stage")
    store(rows, 0)
    store(rows.limit(0), 1)
    assert [r["hashtag"] for r in spark.read.parquet(f"{scratch}/table").collect()] == ["B"]


def test_only_one_complete_object_is_a_status(spark):
    # Lines made up for the test.
    whole = '{"text": "a", "user": {"name": "n"}}'
    lines = {whole: "status", f" {whole} ": "status", '{"text": 1, "text": "a", "user": {"name": "n"}}': "status", f"{whole}],": "malformed",
             f"{whole}],[{whole}": "malformed", f"{whole},{whole}": "malformed", f"{whole}]": "malformed", f"{whole}{whole}": "malformed", f"{whole},1": "malformed",
             f"[{whole}]": "malformed", '{"delete": null}': "delete", "": "malformed", "1": "malformed", '{"text": null, "user": {"name": "n"}}': "incomplete"}
    rows = spark.createDataFrame([(i, None, line) for i, line in enumerate(lines)], "line_id long, received_at timestamp, line string")
    assert [r["kind"] for r in feed.triage(rows).orderBy("line_id").collect()] == list(lines.values())
