"""Posts split once into entity rows, for every stream that counts them.

The landing stream tokenizes each post once and appends its author, hashtag,
mention and link rows to a parquet table partitioned by kind, through Spark's
file sink. The sink's commit log makes the table exactly-once: a replayed
micro-batch never publishes its files twice, and streams that read the table
see only committed files. Leaderboards then read the entity table instead of
the posts, so four consumers share one tokenization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines.operators.entities import post_entities

ENTITY_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("kind", T.StringType()),
])


def run_entity_landing(posts: DataFrame, path: str, checkpoint: str, ts: str = "created_at",
                       trigger: dict | None = None):
    """Append the entity rows of a post stream to the table at ``path``."""
    trig = trigger or {"availableNow": True}
    query = (post_entities(posts, ts).writeStream.format("parquet")
             .partitionBy("kind").option("path", path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(**trig).start())
    if trig.get("availableNow"):
        query.awaitTermination()
    return query


def entity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed entity table read as a stream: post_id, ts, value, target, kind."""
    reader = spark.readStream.schema(ENTITY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def of_kind(kind: str, key: str):
    """An extractor for a leaderboard reading the entity stream: rows of ``kind``
    as (ts, key). The watermark is set on the whole entity stream first, so
    posts without such rows still advance event time (every post has an author
    row)."""
    def extract(entities: DataFrame) -> DataFrame:
        return entities.where(F.col("kind") == kind).select("ts", F.col("value").alias(key))
    return extract
