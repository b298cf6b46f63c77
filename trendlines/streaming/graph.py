"""The mention graph grown from a post stream.

Links become canonical edges. Spark keeps one state row per edge: the earliest
arrival time of a post that gave it and the first and last micro-batch it was
seen in (``current_timestamp()`` is fixed per micro-batch and restored on
replay). An edge is new in a micro-batch exactly when both are that batch, so
the sink appends only new edges, each once over the life of the query, without
reading the stored table. Edges never expire (the state grows with the graph;
use the RocksDB state store provider for large graphs). The stored edge table
is never pruned: a pair pruned from the community view can grow into a
community later. The pruned view is recomputed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines.operators import graph
from trendlines.functions import text as tx
from trendlines.streaming.batches import BATCH, read_batches, write_batch

_EDGE_SCHEMA = T.StructType([T.StructField("src", T.StringType()),
                             T.StructField("dst", T.StringType()),
                             T.StructField("first_seen", T.TimestampType())])


def timed_links(posts: DataFrame, author: str = "username") -> DataFrame:
    """(username, mention, received_at) per mention token."""
    return posts.select(F.col(author).alias("username"), "received_at",
                        F.explode(tx.mentions_of("text")).alias("mention"))


def edge_updates(links: DataFrame) -> DataFrame:
    """Streaming state per canonical edge: src, dst, first_seen, first_batch, last_batch."""
    a, m = F.col("username"), F.col("mention")
    return (links.where(a != m)
            .withColumn("_batch", F.current_timestamp())
            .groupBy(F.least(a, m).alias("src"), F.greatest(a, m).alias("dst"))
            .agg(F.min("received_at").alias("first_seen"),
                 F.min("_batch").alias("first_batch"), F.max("_batch").alias("last_batch")))


class EdgeSink:
    """``foreachBatch`` sink appending the edges first seen in each micro-batch."""

    def __init__(self, out: str):
        self.edges = f"{out.rstrip('/')}/edges"

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        new = (updates.where(F.col("first_batch") == F.col("last_batch"))
               .select("src", "dst", "first_seen"))
        write_batch(new, self.edges, batch_id)


def stored_edges(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out.rstrip('/')}/edges", _EDGE_SCHEMA).drop(BATCH)


def community_view(spark: SparkSession, out: str) -> DataFrame:
    """The pruned graph recomputed from the full stored edge table."""
    return graph.prune_isolated_pairs(stored_edges(spark, out).select("src", "dst"))


def run_edge_stream(posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    author: str = "username"):
    trig = trigger or {"availableNow": True}
    query = (edge_updates(timed_links(posts, author)).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(EdgeSink(out)).trigger(**trig).start())
    if trig.get("availableNow"):
        query.awaitTermination()
    return query
