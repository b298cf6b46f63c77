"""Ranking histories: peaks, the keys that peaked highest and their series.

A history is the sequence of rankings a run wrote, one row per ranked key per
report. Keys are compared byte for byte: 'NA' and '' are ordinary keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlines.functions.timefmt import parse_clock_time as clock_to_ts
from trendlines.operators.rankings import top_n


def peak_counts(history: DataFrame, by: Sequence[str] = ("run_id", "window_minutes"),
                key: str = "obj", count: str = "count") -> DataFrame:
    """Highest count per key (rows with a null count ignored): by..., key, peak, rows."""
    return (history.where(F.col(count).isNotNull())
            .groupBy(*by, key)
            .agg(F.max(count).alias("peak"), F.count(F.lit(1)).alias("rows")))


def top_keys_by_peak(peaks: DataFrame, n: int = 10, by: Sequence[str] = ("run_id",),
                     key: str = "obj") -> DataFrame:
    """The N keys with the highest peak per group: by..., rank, key, peak."""
    return (top_n(peaks, n, by, key=key, count="peak")
            .select(*by, F.col("rank").cast("int").alias("rank"), key, "peak"))


def keep_keys(history: DataFrame, keys: DataFrame, on: Sequence[str] = ("run_id", "obj"),
              count: str = "count") -> DataFrame:
    """History rows whose key is in ``keys`` and whose count is positive.

    A semi-join: the key table is not broadcast by hint; adaptive execution
    broadcasts it when its measured size is small.
    """
    return (history.where(F.col(count) > 0)
            .join(keys.select(*on).distinct(), list(on), "left_semi"))


def parse_clock_time(history: DataFrame, on_date: str, clock: str = "clock_time",
                     time: str = "time") -> DataFrame:
    """Add ``time``: ``on_date`` at the row's ``HH:mm:ss`` clock time (UTC session).

    Malformed or out-of-range clock times give null; times after midnight keep
    the same date.
    """
    return history.withColumn(time, clock_to_ts(clock, on_date))
