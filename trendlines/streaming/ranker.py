"""The total ranker kept current while counter updates stream in.

Each micro-batch of updates is validated (rejected rows go to a quarantine
table), reduced to the newest update per key (by ``seq``) and appended to a
table of updates partitioned by the hour of the window end. The windows the
micro-batch touched are then re-ranked from the newest update of each key and
their full rankings appended, so the newest ranking per window is the current
one. Every table is written per micro-batch and replaced on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines.operators import rankings
from trendlines.plans.updates import MAX_TOP_N, WINDOW, chain_top_n, invalid_updates, valid_updates
from trendlines.streaming.batches import BATCH, read_batches, read_hours, write_batch, write_hours

_UPDATE_SCHEMA = T.StructType([
    T.StructField("chain", T.StringType()), T.StructField("window_s", T.IntegerType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("obj", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("seq", T.LongType())])
_RANKING_SCHEMA = T.StructType([
    T.StructField("chain", T.StringType()), T.StructField("window_s", T.IntegerType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("rank", T.IntegerType()),
    T.StructField("obj", T.StringType()), T.StructField("count", T.LongType())])


class TotalRankerSink:
    """``foreachBatch`` sink maintaining the total rankings under ``out``."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            write_batch(invalid_updates(batch), f"{self.out}/quarantine", batch_id)
            hour = F.floor(F.unix_seconds("window_end") / 3600).cast("bigint")
            newest = rankings.latest_counts(valid_updates(batch), "seq", WINDOW, "obj").persist()
            hours = [r[0] for r in newest.select(hour).distinct().collect()]
            if hours:
                write_hours(newest, hour, f"{self.out}/updates", batch_id)
                touched = newest.select(*WINDOW).distinct()
                history = (read_hours(spark, f"{self.out}/updates", hours, _UPDATE_SCHEMA)
                           .where(F.col(BATCH) <= batch_id).join(touched, list(WINDOW), "left_semi"))
                latest = rankings.latest_counts(history, "seq", WINDOW, "obj")
                ranked = rankings.top_n_varying(rankings.prune_zero_counts(latest),
                                                chain_top_n(), MAX_TOP_N, WINDOW)
                # A touched window whose keys all expired keeps an empty ranking:
                # record it so the newest (empty) ranking replaces an older one.
                write_hours(ranked.select(*WINDOW, F.col("rank").cast("int").alias("rank"),
                                          "obj", "count")
                            .unionByName(touched.select(
                                *WINDOW, F.lit(None).cast("int").alias("rank"),
                                F.lit(None).cast("string").alias("obj"),
                                F.lit(None).cast("bigint").alias("count"))),
                            hour, f"{self.out}/rankings", batch_id)
            newest.unpersist()
        finally:
            batch.unpersist()


def current_total_rankings(spark: SparkSession, out: str) -> DataFrame:
    """The newest ranking of every (chain, window_s, window_end)."""
    r = read_hours(spark, f"{out.rstrip('/')}/rankings", None, _RANKING_SCHEMA)
    newest = F.max(BATCH).over(Window.partitionBy(*WINDOW))
    return (r.withColumn("_newest", newest)
            .where((F.col(BATCH) == F.col("_newest")) & F.col("rank").isNotNull())
            .select(*WINDOW, "rank", "obj", "count"))


def quarantined_updates(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("chain", T.StringType()),
                           T.StructField("obj", T.StringType()), T.StructField("count", T.LongType()),
                           T.StructField("reason", T.StringType())])
    return read_batches(spark, f"{out.rstrip('/')}/quarantine", schema).drop(BATCH)


def run_total_ranker(updates: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the ranker over a streaming DataFrame of counter updates."""
    trig = trigger or {"availableNow": True}
    query = (updates.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(TotalRankerSink(out)).trigger(**trig).start())
    if trig.get("availableNow"):
        query.awaitTermination()
    return query
