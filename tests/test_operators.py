"""Operator unit tests on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines.operators import counts, coverage, entities, graph, history, rankings

UTC = dt.timezone.utc


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def epoch_s(df, col):
    return df.withColumn(col, F.unix_micros(col) / 1_000_000)


POSTS = T.StructType([T.StructField("post_id", T.LongType()),
                      T.StructField("username", T.StringType()),
                      T.StructField("text", T.StringType()),
                      T.StructField("created_at", T.TimestampType()),
                      T.StructField("received_at", T.TimestampType())])

# Token edge cases: text, hashtags, mentions.
TOKEN_CASES = [
    ("RT @ann: nice @Bob #Day1 http://example.com/x", ["DAY1"], ["ann:", "Bob"]),
    ("#Go, #go #GO @Bob: @bob", ["GO,", "GO", "GO"], ["Bob:", "bob"]),
    ("# @ ##x #a#b (#c) ＃d", ["", "#X", "A#B"], [""]),
    ("\x01#a b\x01", ["A"], []),
    ("#a\x0b#b", ["A", "B"], []),
    ("#a\xa0#b", ["A\xa0#B"], []),
    ("#straße #é", ["STRASSE", "É"], []),
    ("", [], []),
    ("a@b #x", ["X"], []),
    (None, [], []),
]


@pytest.fixture(scope="module")
def token_posts(spark):
    rows = [(i, "u", text, at(60), at(61)) for i, (text, _, _) in enumerate(TOKEN_CASES)]
    return spark.createDataFrame(rows, POSTS)


def _by_post(df, col):
    out = {}
    for r in df.collect():
        out.setdefault(r["post_id"], []).append(r[col])
    return out


def test_hashtags_follow_token_rules(token_posts):
    got = _by_post(entities.extract_hashtags(token_posts), "hashtag")
    for i, (_, tags, _) in enumerate(TOKEN_CASES):
        assert sorted(got.get(i, [])) == sorted(tags), TOKEN_CASES[i][0]


def test_mentions_and_links_keep_case(token_posts):
    got = _by_post(entities.extract_mentions(token_posts), "mention")
    links = _by_post(entities.extract_links(token_posts), "mention")
    for i, (_, _, mentions) in enumerate(TOKEN_CASES):
        assert sorted(got.get(i, [])) == sorted(mentions)
        assert sorted(links.get(i, [])) == sorted(mentions)


def test_every_post_gives_one_author_row_and_blank_text_one_empty_token(token_posts):
    assert entities.extract_authors(token_posts).count() == len(TOKEN_CASES)
    tokens = _by_post(entities.tokenize(token_posts), "token")
    assert tokens[7] == [""]
    assert 9 not in tokens
    assert tokens[4] == ["#a", "#b"]


def test_post_entities_match_the_separate_extractions(token_posts):
    kinds = {r["kind"]: r["count"]
             for r in entities.post_entities(token_posts).groupBy("kind").count().collect()}
    assert kinds == {
        "author": len(TOKEN_CASES),
        "hashtag": entities.extract_hashtags(token_posts).count(),
        "mention": entities.extract_mentions(token_posts).count(),
        "link": entities.extract_links(token_posts).count(),
    }


@pytest.fixture(scope="module")
def keyed(spark):
    # One key at epoch seconds 30, 90, 150 and 210.
    return spark.createDataFrame([("X", at(s)) for s in (30, 90, 150, 210)], "obj string, ts timestamp")


def test_rolling_counts_reproduce_the_worked_example(keyed):
    rows = epoch_s(counts.rolling_counts(keyed, "obj", "ts", 300, 60), "window_end").collect()
    got = sorted((r["window_end"], r["count"]) for r in rows)
    assert got == [(60, 1), (120, 2), (180, 3), (240, 4), (300, 4), (360, 3), (420, 2), (480, 1)]


def test_expiry_adds_exactly_one_zero(keyed):
    rows = epoch_s(counts.rolling_counts_with_expiry(keyed, "obj", "ts", 300, 60),
                   "window_end").collect()
    got = sorted((r["window_end"], r["count"]) for r in rows)
    assert got[-1] == (540, 0)
    assert [c for _, c in got].count(0) == 1


def test_window_boundary_and_whole_slides(spark):
    ev = spark.createDataFrame([("k", at(60))], "obj string, ts timestamp")
    for window_s in (9, 10):
        ends = sorted(r[0] for r in epoch_s(counts.rolling_counts(ev, "obj", "ts", window_s, 3),
                                            "window_end").select("window_end").collect())
        assert ends == [63, 66, 69]


@pytest.mark.parametrize("window_s,slide_s", [(60, 60), (5, 3), (10, 0)])
def test_windows_with_fewer_than_two_slides_are_rejected(keyed, window_s, slide_s):
    with pytest.raises(ValueError):
        counts.rolling_counts(keyed, "obj", "ts", window_s, slide_s)


def test_slot_counts_sum_to_event_count(keyed):
    slots = counts.slot_counts(keyed, "obj", "ts", 60)
    assert slots.agg(F.sum("count")).first()[0] == 4
    assert slots.count() == 4


def test_rolling_counts_sum_to_slots_times_events(spark):
    # Deterministic spread of events over keys and times.
    rows = [(f"k{i % 7}", at(1000 + (i * 37) % 3600)) for i in range(500)]
    ev = spark.createDataFrame(rows, "obj string, ts timestamp")
    for window_s, slide_s in ((300, 60), (9, 3), (1200, 60)):
        total = counts.rolling_counts(ev, "obj", "ts", window_s, slide_s).agg(F.sum("count")).first()[0]
        assert total == 500 * (window_s // slide_s)


def test_rolling_counts_do_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 5}", at(i * 7)) for i in range(300)]
    ev = spark.createDataFrame(rows, "obj string, ts timestamp")
    a = counts.rolling_counts(ev.repartition(1), "obj", "ts", 60, 20).collect()
    b = counts.rolling_counts(ev.repartition(7), "obj", "ts", 60, 20).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_grid_coverage_counts_seconds_since_start(keyed):
    ends = counts.rolling_counts(keyed, "obj", "ts", 300, 60)
    rows = epoch_s(coverage.grid_coverage(ends, 300, "1970-01-01 00:00:00"), "window_end").collect()
    got = sorted((r["window_end"], r["actual_window_s"], r["short"]) for r in rows)
    assert [g[1] for g in got] == [60, 120, 180, 240, 300, 300, 300, 300]
    assert [g[2] for g in got] == [True] * 4 + [False] * 4


def test_tick_coverage_with_uneven_emits(spark):
    # Three slots of 3 s; emits at 3, 6, 9, 14 and 17 s after a start at 0 (one recorded twice).
    rows = [(i, "c", 0, 3, 9, at(0), at(s)) for i, s in enumerate((3, 6, 9, 14, 17, 17))]
    ticks = spark.createDataFrame(rows, "tick_id long, component string, task int, slide_s int, "
                                        "window_s int, started_at timestamp, emitted_at timestamp")
    got = sorted((r["emitted_at"], r["actual_window_s"])
                 for r in epoch_s(coverage.tick_coverage(ticks), "emitted_at").collect())
    assert got == [(3, 3), (6, 6), (9, 9), (14, 11), (17, 11)]


@pytest.fixture(scope="module")
def updates(spark):
    return spark.createDataFrame(
        [(1, "a", 5), (2, "b", 3), (3, "c", 3), (4, "a", 1), (5, "d", 4), (6, "d", 0)],
        "seq long, obj string, count long").withColumn("window_end", F.lit(at(60)))


def test_latest_count_replaces_even_when_lower(updates):
    got = {r["obj"]: r["count"] for r in rankings.latest_counts(updates, "seq", ("window_end",)).collect()}
    assert got == {"a": 1, "b": 3, "c": 3, "d": 0}
    live = rankings.prune_zero_counts(rankings.latest_counts(updates, "seq", ("window_end",)))
    assert sorted(r["obj"] for r in live.collect()) == ["a", "b", "c"]


def test_top_n_breaks_ties_by_key_and_keeps_n_rows(updates):
    live = rankings.prune_zero_counts(rankings.latest_counts(updates, "seq", ("window_end",)))
    top2 = rankings.top_n(live, 2)
    assert [(r["rank"], r["obj"]) for r in top2.orderBy("rank").collect()] == [(1, "b"), (2, "c")]
    assert [r["obj"] for r in rankings.top_n(live, 1).collect()] == ["b"]


def test_merge_does_not_depend_on_the_split(updates):
    whole = rankings.merge_rankings(updates, "seq", 2).collect()
    parts = rankings.merge_rankings([updates.where("seq % 2 = 0"), updates.where("seq % 2 = 1")],
                                    "seq", 2).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, parts))


def test_resample_repeats_a_ranking_thirty_times(updates):
    live = rankings.prune_zero_counts(rankings.latest_counts(updates, "seq", ("window_end",)))
    top2 = rankings.top_n(live, 2)
    assert rankings.resample_rankings(top2, 60, 2).count() == 60
    assert rankings.resample_rankings(top2, 3, 2).count() == 4


def test_report_block_format(updates):
    live = rankings.prune_zero_counts(rankings.latest_counts(updates, "seq", ("window_end",)))
    report = rankings.ranking_report(rankings.top_n(live, 2)).first()["report"]
    assert report == "----------- Rankings: 1970/01/01 00:01:00-----------\nb : 3\nc : 3\n\n"


def test_invalid_parameters_and_rows_are_rejected(spark, updates):
    with pytest.raises(ValueError):
        rankings.top_n(updates, 0)
    with pytest.raises(ValueError):
        rankings.resample_rankings(updates, 60, 0)
    bad = spark.createDataFrame([(None, 1), ("x", -1)], "obj string, count long")
    with pytest.raises(Exception):
        rankings.require_rankable(bad).collect()


@pytest.fixture(scope="module")
def links(spark):
    pairs = [("a", "b"), ("b", "a"), ("a", "b"), ("s", "s"), ("h", "x"), ("h", "y"), ("z", "h"),
             ("p", "q"), ("q", "r"), ("Bob", "bob")]
    return spark.createDataFrame(pairs, "username string, mention string")


def test_edges_vertices_and_degrees(links):
    edges = graph.mention_edges(links)
    assert sorted(map(tuple, edges.collect())) == sorted(
        [("a", "b"), ("h", "x"), ("h", "y"), ("h", "z"), ("p", "q"), ("q", "r"), ("Bob", "bob")])
    assert graph.mention_vertices(edges).count() == 11
    degrees = {r["id"]: r["degree"] for r in graph.vertex_degrees(edges).collect()}
    assert degrees["h"] == 3 and degrees["q"] == 2
    assert sum(degrees.values()) == 2 * edges.count()


def test_pruning_removes_exactly_the_isolated_pairs(links):
    edges = graph.mention_edges(links)
    kept = graph.prune_isolated_pairs(edges)
    removed = graph.isolated_pairs(edges)
    assert sorted(map(tuple, removed.collect())) == [("Bob", "bob"), ("a", "b")]
    assert kept.count() + removed.count() == edges.count()
    assert sorted(map(tuple, graph.prune_isolated_pairs(kept).collect())) == sorted(map(tuple, kept.collect()))


def test_components_equal_brute_force_on_a_long_path(spark):
    # A path of 40 vertices plus a triangle and a pair.
    names = [f"v{i:02d}" for i in range(40)]
    pairs = list(zip(names, names[1:])) + [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("p", "q")]
    edges = graph.mention_edges(spark.createDataFrame(pairs, "username string, mention string"))
    got = {r["id"]: (r["component"], r["size"]) for r in graph.connected_components(edges).collect()}
    assert all(got[n] == ("v00", 40) for n in names)
    assert got["t3"] == ("t1", 3) and got["q"] == ("p", 2)


@pytest.fixture(scope="module")
def history_rows(spark):
    rows = [(1, 0, "23:59:00", "007", 5), (2, 0, "23:59:00", "NA", 4), (3, 0, "23:59:00", 'A"B', 3),
            (4, 0, "23:59:00", "", 2), (5, 0, "23:59:00", "GO,", 1), (6, 0, "00:00:00", "NA", 9),
            (7, 0, "23.01.05", "zz", 50), (8, 0, None, "zz", 40), (9, 0, "00:00:02", "NA", None),
            (10, 1, "12:00:00", "solo", 0)]
    return (spark.createDataFrame(rows, "line_id long, run_id long, clock_time string, obj string, count long")
            .withColumn("window_minutes", F.lit(20)).withColumn("file_name", F.lit("hashtags-20.csv")))


def test_peak_and_top_keys(history_rows):
    peaks = history.peak_counts(history_rows)
    got = {(r["run_id"], r["obj"]): (r["peak"], r["rows"]) for r in peaks.collect()}
    assert got[(0, "NA")] == (9, 2) and got[(0, "zz")] == (50, 2)
    top = history.top_keys_by_peak(peaks, 1)
    assert sorted((r["run_id"], r["obj"]) for r in top.collect()) == [(0, "zz"), (1, "solo")]


def test_peak_series_ignores_malformed_clocks(history_rows):
    from trendlines.plans.history import peak_series
    rows = peak_series(history_rows, n=1).collect()
    assert sorted(r["line_id"] for r in rows) == [2, 6]


def test_window_coverage_dispatches_to_grid_and_ticks(spark, keyed):
    ends = counts.rolling_counts(keyed, "obj", "ts", 300, 60)
    grid = coverage.window_coverage(ends, 300, 60, started_at="1970-01-01 00:00:00")
    assert grid.count() == 8
    rows = [(i, "c", 0, 3, 9, at(0), at(s)) for i, s in enumerate((3, 6, 9, 14))]
    ticks = spark.createDataFrame(rows, "tick_id long, component string, task int, slide_s int, "
                                        "window_s int, started_at timestamp, emitted_at timestamp")
    assert coverage.window_coverage(ticks, 9, 3, emitted_at="emitted_at").count() == 4
    with pytest.raises(ValueError):
        coverage.window_coverage(ends, 300, 300, started_at="1970-01-01 00:00:00")


def test_text_report_files(spark, updates, scratch):
    import glob
    from trendlines.sources.reports import write_ranking_report
    live = rankings.prune_zero_counts(rankings.latest_counts(updates, "seq", ("window_end",)))
    write_ranking_report(rankings.top_n(live, 2), f"{scratch}/report")
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{scratch}/report/part-*")))
    assert text == "----------- Rankings: 1970/01/01 00:01:00-----------\nb : 3\nc : 3\n\n"


def test_ranking_csv_from_a_ranking(spark, updates, scratch):
    import glob
    from trendlines.sources.csvfiles import write_ranking_csv
    live = rankings.prune_zero_counts(rankings.latest_counts(updates, "seq", ("window_end",)))
    write_ranking_csv(rankings.top_n(live, 2), f"{scratch}/csv", window_minutes=20)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/csv/part-*.csv"))
    assert text == "Timestamp,Object,Count,Window Length\n00:01:00,b,3,20\n00:01:00,c,3,20\n"


def test_clock_times_on_a_date(spark, history_rows):
    rows = {r["line_id"]: r["time"] for r in history.parse_clock_time(history_rows, "2024-03-09").collect()}
    assert rows[7] is None and rows[8] is None
    assert rows[1].strftime("%H:%M:%S") == "23:59:00" and rows[6].strftime("%d %H") == "09 00"


def test_stream_rolling_counts_equal_batch(spark, scratch):
    from trendlines.streaming.leaderboards import stream_rolling_counts
    rows = [(f"k{i % 3}", at(i * 11)) for i in range(60)]
    spark.createDataFrame(rows, "obj string, ts timestamp").write.parquet(f"{scratch}/in")
    events = (spark.readStream.schema("obj string, ts timestamp").parquet(f"{scratch}/in")
              .withWatermark("ts", "1 hour"))
    q = (stream_rolling_counts(events, "obj", 60, 20).writeStream.outputMode("complete")
         .format("memory").queryName("rolling_test").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT * FROM rolling_test")
    want = counts.rolling_counts(spark.read.parquet(f"{scratch}/in"), "obj", "ts", 60, 20)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
