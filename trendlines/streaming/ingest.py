"""Continuous ingest of landed feed lines into a post table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendlines.sources import feed
from trendlines.streaming.batches import BATCH, read_batches, write_batch

POST_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("screen_name", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("retweet_count", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("line", T.StringType())])


class IngestSink:
    """``foreachBatch`` sink: each line parsed once, posts and bad lines written per batch."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if "line_id" not in lines.columns:  # lines straight from landed files
            lines = feed.number_lines(lines, batch_id)
        parsed = feed.classify_lines(lines).persist()
        try:
            posts, quarantine = feed.split_classified(parsed)
            write_batch(posts, f"{self.out}/posts", batch_id)
            write_batch(quarantine, f"{self.out}/quarantine", batch_id)
        finally:
            parsed.unpersist()


def ingested_posts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out.rstrip('/')}/posts", POST_SCHEMA).drop(BATCH)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).drop(BATCH)


def run_ingest(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    trig = trigger or {"availableNow": True}
    query = (lines.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(IngestSink(out)).trigger(**trig).start())
    if trig.get("availableNow"):
        query.awaitTermination()
    return query
