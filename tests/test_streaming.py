"""Streaming jobs equal their batch results across micro-batches, replays and restarts.

Each test lands a table as several parquet files in arrival order, processes
the first files, forgets the last commit (so that micro-batch is replayed, as
after a crash), lands the rest and resumes from the checkpoint.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlines import schemas
from trendlines.operators import entities, graph
from trendlines.operators.counts import windows_from_slots
from trendlines.plans import feed as feed_plans
from trendlines.plans import hashtags, updates, users
from trendlines.sources import feed as feed_source
from trendlines.sources.tables import read_table, stream_table
from trendlines.streaming import graph as sgraph
from trendlines.streaming import feed_boards, ingest, leaderboards, ranker
from trendlines.streaming import jobs as stream_jobs
from trendlines.streaming.jobs import AUTHORS, HASHTAGS
from trendlines.streaming.leaderboards import (
    LeaderboardSink, csv_ledger, current_rankings, labelled, report_ledger, run_leaderboard)

from oracle import assert_same, duck, spark_rows

PARTS = 4


def land(spark, folder, name, order, target):
    """Write table ``name`` as PARTS files ordered by ``order``, oldest first."""
    df = read_table(spark, folder, name)
    # Ordered split of a small test table into PARTS files.
    ranked = df.withColumn("_q", F.ntile(PARTS).over(Window.orderBy(order)) - 1)
    files = []
    for i in range(PARTS):
        path = f"{target}/stage/part-{i}"
        ranked.where(F.col("_q") == i).drop("_q").coalesce(1).write.parquet(path)
        files.append(next(f for f in os.listdir(path) if f.endswith(".parquet")))
    return [(f"{target}/stage/part-{i}/{f}", f"{target}/landing/{name}-{i}.parquet")
            for i, f in enumerate(files)]


def publish(pairs, upto, start=0):
    os.makedirs(os.path.dirname(pairs[0][1]), exist_ok=True)
    for i in range(start, upto):
        shutil.copy(pairs[i][0], pairs[i][1])
        os.utime(pairs[i][1], (1_700_000_000 + i, 1_700_000_000 + i))


def forget_last_commit(checkpoint):
    commits = sorted(int(c) for c in os.listdir(f"{checkpoint}/commits") if c.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def stream(spark, landing, name):
    return stream_table(spark, landing, name, max_files_per_trigger=1, pattern=f"{name}-*.parquet")


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def run_twice(spark, scratch, small, name, order, start):
    pairs = land(spark, small, name, order, scratch)
    landing = f"{scratch}/landing"
    publish(pairs, 2)
    start(stream(spark, landing, name), last=False)
    forget_last_commit(f"{scratch}/checkpoint")
    publish(pairs, PARTS, 2)
    start(stream(spark, landing, name), last=True)


def test_author_leaderboard_and_report(spark, scratch, small):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = f"{scratch}/tables"

    def start(posts, last):
        run_leaderboard(posts, AUTHORS, out, f"{scratch}/checkpoint", None, close_at_end=last)

    run_twice(spark, scratch, small, "posts", "received_at", start)
    got = labelled(current_rankings(spark, out, "username"), AUTHORS)
    assert spark_rows(got) == spark_rows(users.most_active_users(spark, small))
    report = report_ledger(spark, out)
    assert spark_rows(report) == spark_rows(users.user_ranking_report(spark, small))
    text = spark.read.text(f"{out}/report/text", wholetext=True).collect()
    blocks = "".join(r[0] + "\n" for r in text)
    assert blocks.count("----------- Rankings: ") == report.count()


def test_trending_csv_sink(spark, scratch, small):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = f"{scratch}/tables"

    def start(posts, last):
        run_leaderboard(posts, HASHTAGS, out, f"{scratch}/checkpoint", None, close_at_end=last)

    run_twice(spark, scratch, small, "posts", "received_at", start)
    got = labelled(current_rankings(spark, out, "hashtag"), HASHTAGS)
    assert spark_rows(got) == spark_rows(hashtags.trending_hashtags(spark, small))
    lines = None
    for name in hashtags.CSV_FILE_NAMES.values():
        part = csv_ledger(spark, out, name).select(F.lit(name).alias("file_name"), "window_end",
                                                   "rank", "line")
        lines = part if lines is None else lines.unionByName(part)
    assert spark_rows(lines) == spark_rows(hashtags.hashtag_ranking_csv(spark, small))


def test_total_ranker(spark, scratch, small):
    out = f"{scratch}/tables"

    def start(stream_df, last):
        ranker.run_total_ranker(stream_df, out, f"{scratch}/checkpoint")

    run_twice(spark, scratch, small, "rank_updates", "seq", start)
    assert spark_rows(ranker.current_total_rankings(spark, out)) == spark_rows(
        updates.total_rankings(spark, small))
    assert spark_rows(ranker.quarantined_updates(spark, out)) == spark_rows(
        updates.validate_rank_updates(spark, small))


def test_edges_grow_once_each(spark, scratch, small):
    out = f"{scratch}/tables"

    def start(stream_df, last):
        sgraph.run_edge_stream(stream_df, out, f"{scratch}/checkpoint")

    run_twice(spark, scratch, small, "posts", "received_at", start)
    edges = sgraph.stored_edges(spark, out)
    posts = read_table(spark, small, "posts")
    a, m = F.col("username"), F.col("mention")
    want = (sgraph.timed_links(posts).where(a != m)
            .groupBy(F.least(a, m).alias("src"), F.greatest(a, m).alias("dst"))
            .agg(F.min("received_at").alias("first_seen")))
    assert spark_rows(edges) == spark_rows(want)
    pruned = sgraph.community_view(spark, out)
    assert spark_rows(pruned) == spark_rows(
        graph.prune_isolated_pairs(graph.mention_edges(sgraph.timed_links(posts))))


def test_feed_ingest(spark, scratch, small):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = f"{scratch}/tables"

    def start(stream_df, last):
        ingest.run_ingest(stream_df, out, f"{scratch}/checkpoint")

    run_twice(spark, scratch, small, "feed_lines", "received_at", start)
    assert spark_rows(ingest.ingested_posts(spark, out)) == spark_rows(
        feed_plans.ingest_feed(spark, small))
    lines = read_table(spark, small, "feed_lines")
    assert ingest.quarantined_lines(spark, out).count() + ingest.ingested_posts(spark, out).count() \
        == lines.count()


def test_more_slot_counts_are_summed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(leaderboards, "TASK_WINDOWS", 300)
    slots = spark.range(2_000).selectExpr("(id % 50) * 3000000 AS slot_us", "concat('u', id % 70) AS username", "id AS count")
    found = leaderboards.window_counts(slots, AUTHORS)
    assert found.rdd.getNumPartitions() == 2_000 * 3 // 300 + 1
    want = windows_from_slots(slots, ["username"], AUTHORS.offsets(), AUTHORS.slide_s)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_a_busy_hour_is_written_by_several_tasks(spark, monkeypatch, scratch):
    monkeypatch.setattr(leaderboards, "TASK_SLOTS", 100)
    posts = spark.range(1_000).selectExpr("id AS post_id", "concat('u', id) AS username", "timestamp_seconds(id % 60) AS created_at")
    LeaderboardSink(scratch, AUTHORS)(posts, 0)
    files = spark.read.parquet(f"{scratch}/slots").groupBy(F.input_file_name()).count()
    assert files.agg(F.sum("count"), F.max("count") < 300).first() == (1_000, True)


def test_bounded_lateness_drops_posts_behind_the_watermark(spark, scratch):
    """Posts made up for the test: an on-time burst, a later post, then one very late post."""
    import datetime as dt
    from trendlines.streaming.jobs import BOUNDED_LATENESS_S
    utc = dt.timezone.utc
    t0 = dt.datetime(2024, 3, 9, 10, 0, tzinfo=utc)
    files = [
        [(1, "a", "a", "#on #time", t0, t0)],
        [(2, "b", "b", "#moves", t0 + dt.timedelta(minutes=90), t0 + dt.timedelta(minutes=90))],
        [(3, "c", "c", "#late", t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=91)),
         (4, "d", "d", "#near", t0 + dt.timedelta(minutes=85), t0 + dt.timedelta(minutes=91))],
    ]
    landing = f"{scratch}/landing"
    for i, rows in enumerate(files):
        path = f"{scratch}/stage/{i}"
        (spark.createDataFrame([(*r, None) for r in rows], schemas.POSTS)
         .coalesce(1).write.parquet(path))
        src = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        shutil.copy(f"{path}/{src}", f"{landing}/posts-{i}.parquet")
        os.utime(f"{landing}/posts-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))

    def tags(lateness, name):
        out = f"{scratch}/{name}"
        run_leaderboard(stream(spark, landing, "posts"), HASHTAGS, out, f"{scratch}/ck-{name}",
                        lateness)
        return {r["hashtag"] for r in current_rankings(spark, out, "hashtag").collect()}

    bounded = tags(BOUNDED_LATENESS_S, "bounded")
    assert "LATE" not in bounded and {"ON", "TIME", "MOVES", "NEAR"} <= bounded
    assert "LATE" in tags(None, "unbounded")


def test_report_blocks_are_written_once_across_a_close_and_restart(spark, scratch, small):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = f"{scratch}/tables"
    pairs = land(spark, small, "posts", "received_at", scratch)
    landing = f"{scratch}/landing"
    publish(pairs, 2)
    run_leaderboard(stream(spark, landing, "posts"), AUTHORS, out, f"{scratch}/checkpoint",
                    None, close_at_end=True)
    publish(pairs, PARTS, 2)
    run_leaderboard(stream(spark, landing, "posts"), AUTHORS, out, f"{scratch}/checkpoint",
                    None, close_at_end=True)
    ledger = report_ledger(spark, out)
    assert ledger.count() == ledger.select("window_end").distinct().count()
    assert ledger.count() == users.user_ranking_report(spark, small).count()


def test_leaderboards_from_landed_entities(spark, scratch, small):
    """Entities landed once (with a replayed batch) feed the leaderboards exactly once."""
    from trendlines.streaming.entities import entity_stream, of_kind, run_entity_landing
    from trendlines.streaming.leaderboards import Board
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    table = f"{scratch}/entities"

    def start(posts, last):
        run_entity_landing(posts, table, f"{scratch}/checkpoint")

    run_twice(spark, scratch, small, "posts", "received_at", start)
    landed = spark.read.parquet(table)
    assert landed.where("kind = 'author'").count() == read_table(spark, small, "posts").count()
    board = Board("hashtag", of_kind("hashtag", "hashtag"), HASHTAGS.horizons, 5,
                  horizon_col="window_minutes")
    out = f"{scratch}/board"
    run_leaderboard(entity_stream(spark, table, max_files_per_trigger=2), board, out,
                    f"{scratch}/board-checkpoint", ts="ts")
    got = labelled(current_rankings(spark, out, "hashtag"), board)
    assert spark_rows(got) == spark_rows(hashtags.trending_hashtags(spark, small))


def land_posts(spark, scratch, files):
    """Land made-up posts, each (id, text, created, arrived) in seconds after ten o'clock, as files in order."""
    import datetime as dt
    start = dt.datetime(2024, 3, 9, 10, 0, tzinfo=dt.timezone.utc)
    at = lambda s: start + dt.timedelta(seconds=s)
    landing = f"{scratch}/landing"
    os.makedirs(landing, exist_ok=True)
    first = len(os.listdir(landing))
    for i, rows in enumerate(files, first):
        path = f"{scratch}/stage/{i}"
        (spark.createDataFrame([(n, f"user{n}", f"user{n}", text, at(made), at(came), None) for n, text, made, came in rows], schemas.POSTS)
         .coalesce(1).write.parquet(path))
        src = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        shutil.copy(f"{path}/{src}", f"{landing}/posts-{i}.parquet")
        os.utime(f"{landing}/posts-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return stream(spark, landing, "posts")


def test_a_post_of_last_week_counts(spark, scratch):
    posts = land_posts(spark, scratch, [[(1, "#now", 0, 0)], [(2, "#later", 9 * 86_400, 9 * 86_400)], [(3, "#old", 1, 9 * 86_400 + 5)]])
    run_leaderboard(posts, HASHTAGS, f"{scratch}/tables", f"{scratch}/checkpoint")
    rows = current_rankings(spark, f"{scratch}/tables", "hashtag")
    assert rows.where("hashtag = 'OLD'").count() == 5 + 10 + 20


def test_posts_without_a_key_advance_time(spark, scratch):
    posts = land_posts(spark, scratch, [[(1, "#first", 0, 0)], [(2, "no tag", 5_400, 5_400)], [(3, "#late", 300, 5_401), (4, "#near", 5_000, 5_402)]])
    run_leaderboard(posts, HASHTAGS, f"{scratch}/tables", f"{scratch}/checkpoint", 600)
    tags = {r["hashtag"] for r in current_rankings(spark, f"{scratch}/tables", "hashtag").collect()}
    assert tags == {"FIRST", "NEAR"}


def test_published_blocks_stay_across_close_and_resume(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out, first = f"{scratch}/tables", [[(1, "a", 0, 0), (1, "a", 2, 2)], [(2, "b", 60, 60)]]
    later = [[(3, "c", 600, 600), (2, "b", 62, 601)], [(4, "d", 4_000, 4_000)], [(5, "e", 4_001, 4_001)]]
    run_leaderboard(land_posts(spark, scratch, first), AUTHORS, out, f"{scratch}/checkpoint", 600)
    before = {r["window_end"] for r in report_ledger(spark, out).collect()}
    run_leaderboard(land_posts(spark, scratch, later), AUTHORS, out, f"{scratch}/checkpoint", 600, close_at_end=False)
    assert before <= {r["window_end"] for r in report_ledger(spark, out).collect()}
    run_leaderboard(land_posts(spark, scratch, []), AUTHORS, out, f"{scratch}/checkpoint", 600)
    os.makedirs(f"{scratch}/all")
    spark.read.parquet(f"{scratch}/landing").write.parquet(f"{scratch}/all/posts.parquet")
    assert spark_rows(report_ledger(spark, out)) == spark_rows(users.user_ranking_report(spark, f"{scratch}/all"))
    text = "".join(r[0] + "\n" for r in spark.read.text(f"{out}/report/text", wholetext=True).collect())
    assert text.count("----------- Rankings: ") == report_ledger(spark, out).count()


def test_closing_finds_the_current_rankings_once(spark, scratch, monkeypatch):
    out, kept = f"{scratch}/tables", []
    posts = land_posts(spark, scratch, [[(1, "#a", 0, 0)], [(2, "#b", 60, 60)]])
    run_leaderboard(posts, AUTHORS, out, f"{scratch}/checkpoint", close_at_end=False)
    write = leaderboards.write_batch

    def note(df, table, batch_id):
        # The newest window is known by now, so what it was taken from must still be at hand.
        kept.append(current_rankings(spark, out, "username").storageLevel.useMemory)
        write(df, table, batch_id)

    monkeypatch.setattr(leaderboards, "write_batch", note)
    LeaderboardSink(out, AUTHORS).close(spark)
    assert kept == [True]
    assert not current_rankings(spark, out, "username").storageLevel.useMemory
    assert report_ledger(spark, out).count() == 6


@pytest.mark.parametrize("name, job", [("posts", "stream_mention_edges"), ("feed_lines", "stream_ingest_feed"),
                                       ("rank_updates", "stream_total_rankings"), ("posts", "stream_trending_hashtags")])
def test_tables_of_part_files_and_missing_tables(spark, scratch, small, name, job):
    run = getattr(stream_jobs, job)
    read_table(spark, small, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert spark_rows(run(spark, scratch, f"{scratch}/out")) == spark_rows(run(spark, small))
    # The same folder continues: nothing is left to read and nothing changes.
    assert run(spark, scratch, f"{scratch}/out").count() == run(spark, small).count() > 0
    with pytest.raises(AnalysisException):
        run(spark, f"{scratch}/nothing")


def test_feed_boards_go_on_after_a_stop_between_outputs(spark, scratch, small, monkeypatch):
    folder, files = f"{scratch}/landing", land(spark, small, "feed_lines", "received_at", scratch)
    out = f"{scratch}/out"
    publish(files, 2)

    def run():
        lines = stream_table(spark, folder, "feed_lines", max_files_per_trigger=1, pattern="feed_lines-*.parquet")
        return feed_boards.run_feed_boards(lines, out, f"{scratch}/checkpoint", stream_jobs.FEED_BOARDS)

    sink = run()
    seen = spark_rows(sink.rankings(spark))
    publish(files, PARTS, start=2)
    write = LeaderboardSink.__call__

    def stop_at_hashtags(self, posts, batch_id):
        if self.board.key == "hashtag":
            raise RuntimeError("stopped for the test")
        write(self, posts, batch_id)

    with monkeypatch.context() as m, pytest.raises(Exception):
        m.setattr(LeaderboardSink, "__call__", stop_at_hashtags)
        run()
    assert spark_rows(sink.rankings(spark)) == seen  # no board runs ahead of the others
    sink = run()
    assert_same(sink.rankings(spark), duck(small), stream_jobs.STREAM_FEED_BOARDS_SQL)
    lines = read_table(spark, small, "feed_lines")
    posts, rest = feed_source.split_feed(lines)
    edges = graph.mention_edges(entities.extract_links(posts.withColumnRenamed("line_id", "post_id")))
    assert spark_rows(spark.read.parquet(f"{out}/graph/edges")) == spark_rows(edges)
    assert spark_rows(spark.read.parquet(f"{out}/graph/communities")) == spark_rows(graph.prune_isolated_pairs(edges))
    assert spark_rows(ingest.quarantined_lines(spark, out)) == spark_rows(rest)
    for chain in ("users", "mentions"):
        blocks = report_ledger(spark, f"{out}/{chain}")
        assert blocks.count() == blocks.select("window_end").distinct().count() == sink.rankings(spark).where(F.col("chain") == chain).select("window_end").distinct().count()
    for minutes, name in HASHTAGS.csv_files.items():
        assert csv_ledger(spark, f"{out}/hashtags", name).count() == sink.rankings(spark).where(f"chain = 'hashtags' and window_s = {minutes * 60}").count()
