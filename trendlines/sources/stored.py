"""Replacing partitions of a stored table so that a stop at any point loses nothing.

New contents are first written completely to a staging folder, each time under a
higher number, and then put in place partition by partition. The number is noted
once all are in place. A run that finds contents without a note puts them in
place again before it reads the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none or it has no file yet; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _newest(spark: SparkSession, path: str) -> int:
    found = read_table_if_any(spark, path)
    return 0 if found is None else found.agg(F.max("number")).first()[0] or 0


def _put_in_place(spark: SparkSession, number: int, table_path: str, staging_path: str, by: str) -> None:
    (spark.read.parquet(f"{staging_path}/contents/number={number}").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(table_path))
    spark.range(1).select(F.lit(number).alias("number")).write.mode("append").parquet(f"{staging_path}/in-place")


def finish_replacing(spark: SparkSession, table_path: str, staging_path: str, by: str) -> None:
    """Complete a replacement that stopped part-way, if there is one."""
    number = _newest(spark, f"{staging_path}/contents")
    if number > _newest(spark, f"{staging_path}/in-place"):
        _put_in_place(spark, number, table_path, staging_path, by)


def replace_partitions(rows: DataFrame, table_path: str, staging_path: str, by: str) -> None:
    """Replace the partitions of ``table_path`` that ``rows`` has; ``rows`` may come from that table."""
    spark = rows.sparkSession
    number = _newest(spark, f"{staging_path}/contents") + 1
    rows.write.mode("overwrite").parquet(f"{staging_path}/contents/number={number}")
    _put_in_place(spark, number, table_path, staging_path, by)
