"""Idempotent micro-batch outputs.

A ``foreachBatch`` sink writes micro-batch N into folders of its own in overwrite
mode: ``<table>/batch_id=N``, or ``<table>/hour=H/batch_id=N`` where readers look
for certain hours only. A micro-batch that is replayed after a restart (same
input) rewrites the same folders with the same rows, so nothing is lost or
doubled. Readers see the table as the union of the folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
HOUR = "hour"


def batch_path(table: str, batch_id: int | str) -> str:
    return f"{table.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int | str,
                partition_by: Sequence[str] = ()) -> None:
    """Write (or rewrite) one micro-batch's rows of a table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def write_hours(df: DataFrame, hour: Column, table: str, batch_id: int | None = None,
                order: Sequence[str] = (), parts: int | None = None) -> None:
    """Write rows into the folders of their hours, replacing only those.

    With ``batch_id`` an hour holds one folder for each micro-batch, and only
    this one's are replaced. ``parts`` tasks write equal shares of the rows, cut
    along the columns of ``order``, however many rows an hour has.
    """
    by = [HOUR]
    df = df.withColumn(HOUR, hour)
    if batch_id is not None:
        by, df = [HOUR, BATCH], df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    dealt = df.repartitionByRange(parts, HOUR, *order) if parts else df.hint("rebalance", HOUR)
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(table))


def read_if_present(spark: SparkSession, path: str, schema: T.StructType,
                    base: str | None = None) -> DataFrame:
    """A stored table, or an empty one if nothing was written there yet.

    Any other error, such as a schema that does not fit, is raised.
    """
    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_hours(spark: SparkSession, table: str, hours: Sequence[int] | None,
               schema: T.StructType) -> DataFrame:
    """Rows of the given hours (of all, for None) with their ``batch_id``.

    Only the folders of these hours are listed, however many others there are.
    """
    full = T.StructType([*schema.fields, T.StructField(HOUR, T.LongType()), T.StructField(BATCH, T.LongType())])
    path = table if hours is None else f"{table}/{HOUR}={{{','.join(map(str, hours))}}}"
    return read_if_present(spark, path, full, base=table if hours is not None else None).drop(HOUR)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a table with a ``batch_id`` column (empty if none yet)."""
    return read_if_present(spark, table, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
