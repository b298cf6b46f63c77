"""All leaderboards and the mention graph, kept current by one stream over the raw feed.

Each micro-batch of lines is parsed once. Its posts go to the boards of authors,
mentions and hashtags and to the edge table, its other lines to the quarantine. Every
output is stored under the micro-batch's number, so one that stopped between two
outputs replaces what it wrote when it runs again. Its number is noted last: readers
take rankings up to the noted one, so all boards show the same micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines.operators import entities, graph
from trendlines.sources import feed
from trendlines.streaming.batches import BATCH, read_batches, read_if_present, write_batch
from trendlines.streaming.leaderboards import Board, LeaderboardSink, current_rankings

_EDGE_SCHEMA = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])
_DONE_SCHEMA = T.StructType([T.StructField("done", T.LongType())])


class FeedBoards:
    """The ``foreachBatch`` sink that keeps several boards and the graph under ``out``.

    ``boards`` maps the name of each chain to its board.
    """

    def __init__(self, out: str, boards: dict[str, Board]):
        self.out = out.rstrip("/")
        self.sinks = {chain: LeaderboardSink(f"{self.out}/{chain}", board) for chain, board in boards.items()}

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if "line_id" not in lines.columns:  # lines straight from landed files
            lines = feed.number_lines(lines, batch_id)
        parsed = feed.classify_lines(lines).persist()
        try:
            posts, quarantine = feed.split_classified(parsed)
            write_batch(quarantine, f"{self.out}/quarantine", batch_id)
            write_batch(graph.mention_edges(entities.extract_links(posts.withColumnRenamed("line_id", "post_id"))), f"{self.out}/edges", batch_id)
            counted = feed.as_counting_posts(posts)
            for sink in self.sinks.values():
                sink(counted, batch_id)
        finally:
            parsed.unpersist()
        write_batch(lines.sparkSession.createDataFrame([(batch_id,)], _DONE_SCHEMA), f"{self.out}/done", 0)

    def close(self, spark: SparkSession) -> None:
        """At the end of input, publish all reports and CSV files and the graph of communities."""
        for sink in self.sinks.values():
            sink.close(spark)
        edges = f"{self.out}/graph/edges"
        mention_edges(spark, self.out).write.mode("overwrite").parquet(edges)
        graph.prune_isolated_pairs(spark.read.parquet(edges)).write.mode("overwrite").parquet(f"{self.out}/graph/communities")

    def rankings(self, spark: SparkSession) -> DataFrame:
        """The rankings of all boards as of the last finished micro-batch.

        Columns: chain, window_s, window_end, rank, obj, count.
        """
        done = read_if_present(spark, f"{self.out}/done/{BATCH}=0", _DONE_SCHEMA).first()
        parts = []
        for chain, sink in self.sinks.items():
            seconds = F.create_map(*[F.lit(x) for h in sink.board.horizons for x in (h.label, h.window_s)])
            ranked = current_rankings(spark, sink.out, sink.board.key, up_to=done[0] if done else -1)
            parts.append(ranked.select(F.lit(chain).alias("chain"), F.element_at(seconds, F.col("horizon")).alias("window_s"),
                                       "window_end", "rank", F.col(sink.board.key).alias("obj"), "count"))
        return reduce(DataFrame.unionByName, parts)


def mention_edges(spark: SparkSession, out: str) -> DataFrame:
    """Every edge of the mention graph so far: src, dst. Each micro-batch stored those it saw."""
    return read_batches(spark, f"{out.rstrip('/')}/edges", _EDGE_SCHEMA).select("src", "dst").distinct()


def run_feed_boards(lines: DataFrame, out: str, checkpoint: str, boards: dict[str, Board], trigger: dict | None = None) -> FeedBoards:
    """Start the stream over landed feed lines; with the same folders a stopped one goes on.

    With the default ``availableNow`` trigger the call returns when all input present at start is
    processed and published; with another one the stream keeps running.
    """
    sink = FeedBoards(out, boards)
    trig = trigger or {"availableNow": True}
    query = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(**trig).start()
    if trig.get("availableNow"):
        query.awaitTermination()
        sink.close(lines.sparkSession)
    return sink
