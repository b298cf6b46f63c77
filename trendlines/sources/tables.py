"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlines import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one of ``schemas.TABLES``) from a folder of parquet tables."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def read_rank_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_updates")


def read_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_history")


def read_emit_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emit_ticks")


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Read table ``name`` in a folder of tables as a stream.

    The table is ``<name>.parquet``, a file or a folder of part files, and must
    exist. With a ``pattern`` such as ``posts-*.parquet`` the folder itself is
    where files of the table land, and new ones are picked up.
    ``max_files_per_trigger`` bounds a micro-batch so that a backlog delays input
    instead of overloading a batch.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if not pattern:
        path = table_path(path, name)
        read_table(spark, path.rpartition("/")[0], name)  # an error if there is no such table
        # Spark streams a single file only if its path is a pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
