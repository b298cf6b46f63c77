"""Ranking CSV files: header 'Timestamp,Object,Count,Window Length'.

A ranking CSV line holds the clock time (``HH:mm:ss``), the ranked key, its
count and the window length in minutes. Fields holding a comma, a double quote,
CR or LF, and empty strings, are double-quoted with inner quotes doubled; null
fields are written as nothing. Keys such as 'NA', '007' and '' read back as the
same strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlines import schemas
from trendlines.functions.timefmt import clock_time

HEADER = ("Timestamp", "Object", "Count", "Window Length")
# Read marker for a null field. An empty unquoted field is null and a quoted
# empty field ("") is the empty string; the marker never occurs in a file.
_NULL_MARKER = "\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "comment": "\u0001",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_field(value: str | Column) -> Column:
    """A string field as written to a ranking CSV file (quoted when needed)."""
    v = F.col(value) if isinstance(value, str) else value
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    needs = (v == "") | v.rlike('[,"\r\n]')
    return F.when(v.isNull(), F.lit("")).when(needs, quoted).otherwise(v)


def csv_line(clock: Column, obj: Column, count: Column, minutes: Column) -> Column:
    """One ranking CSV line, without its line terminator."""
    def plain(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))
    return F.concat_ws(",", csv_field(clock), csv_field(obj), plain(count), plain(minutes))


def to_csv_rows(df: DataFrame, clock: str = "clock_time", obj: str = "obj",
                count: str = "count", minutes: str = "window_minutes") -> DataFrame:
    """Rename ranking columns to the CSV header's names."""
    return df.select(F.col(clock).alias("Timestamp"), F.col(obj).alias("Object"),
                     F.col(count).cast("bigint").alias("Count"),
                     F.col(minutes).cast("int").alias("Window Length"))


def write_ranking_csv(rows: DataFrame, path: str, window_minutes: int | None = None,
                      key: str = "obj", mode: str = "error") -> None:
    """Write a ranking CSV folder; each part file starts with the header.

    ``rows`` either already has the header's columns (written in the caller's
    order) or is a ranking (window_end, rank, ``key``, count), written ordered
    by window_end then rank with the clock time of window_end and
    ``window_minutes`` as the last column. An empty ranking writes no lines.
    """
    if "Timestamp" not in rows.columns:
        if window_minutes is None:
            raise ValueError("a ranking needs window_minutes for its last column")
        rows = (rows.orderBy("window_end", "rank")
                .select(clock_time("window_end").alias("Timestamp"), F.col(key).alias("Object"),
                        F.col("count").cast("bigint").alias("Count"),
                        F.lit(window_minutes).cast("int").alias("Window Length")))
    rows.select(*HEADER).write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def write_partitioned_ranking_csv(rows: DataFrame, path: str, by: list[str],
                                  mode: str = "overwrite", only_touched: bool = False) -> None:
    """Write one CSV file per value of ``by`` (a folder per value), rows in given order.

    All rows of one value go to one task, so each folder holds a single file in
    the order of ``sortWithinPartitions``; rows must carry an ``_order`` column.
    With ``only_touched`` the folders of other values stay as they are.
    """
    (rows.repartition(*by).sortWithinPartitions(*by, "_order")
     .select(*by, *HEADER)
     .write.mode(mode).partitionBy(*by).options(**_WRITE_OPTIONS)
     .option("partitionOverwriteMode", "dynamic" if only_touched else "static").csv(path))


def read_ranking_csv(spark: SparkSession, path: str, extra: list | None = None) -> DataFrame:
    """Read ranking CSV files with the declared schema (plus partition columns)."""
    schema = T.StructType(list(schemas.RANKING_CSV.fields) + list(extra or []))
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
