"""How many seconds a counter's window really covered when it was emitted.

A counter that started recently, or whose emits came late, reports windows
that cover fewer (or more) seconds than configured. Coverage is per window,
not per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.functions.timefmt import MICROS
from trendlines.operators.counts import window_slots


def grid_coverage(window_ends: DataFrame, window_s: int, started_at: str,
                  time: str = "window_end") -> DataFrame:
    """Coverage of windows on a regular grid since a start time.

    ``actual_window_s`` is the whole number of seconds from ``started_at`` to
    the window end, at most ``window_s``; ``short`` flags a difference.
    """
    start_us = F.unix_micros(F.to_timestamp(F.lit(started_at)))
    since = F.floor((F.unix_micros(F.col(time)) - start_us) / MICROS)
    actual = F.least(F.lit(window_s).cast("bigint"), since).cast("int")
    return (window_ends.select(time).distinct()
            .withColumn("actual_window_s", actual)
            .withColumn("short", F.col("actual_window_s") != F.lit(window_s)))


def tick_coverage(ticks: DataFrame, by: tuple[str, ...] = ("component", "task")) -> DataFrame:
    """Coverage of recorded emits: each emit against the emit n slides earlier.

    n is ``window_s div slide_s``; the first n emits are measured from the
    task's start. Times are truncated to milliseconds and the difference to
    whole seconds. A tick recorded twice counts once. Ticks are ordered within
    each task only, so the work is spread over the tasks.
    """
    emits = ticks.select(*by, "window_s", "slide_s", "started_at", "emitted_at").distinct()
    n = (F.col("window_s") / F.col("slide_s")).cast("int")
    order = Window.partitionBy(*by).orderBy("emitted_at")
    k = F.row_number().over(order)
    millis = F.unix_millis
    # lag needs a constant offset; the n-th earlier emit is found by position.
    numbered = emits.withColumn("_k", k).withColumn("_n", n)
    earlier = numbered.select(*by, (F.col("_k") + F.col("_n")).alias("_k"),
                              F.col("emitted_at").alias("_ref"))
    joined = numbered.join(earlier, [*by, "_k"], "left")
    ref = F.when(F.col("_k") <= F.col("_n"), F.col("started_at")).otherwise(F.col("_ref"))
    actual = ((millis(F.col("emitted_at")) - millis(ref)) / 1000).cast("int")
    return (joined.select(*by, "emitted_at", actual.alias("actual_window_s"), "window_s")
            .withColumn("short", F.col("actual_window_s") != F.col("window_s"))
            .drop("window_s"))


def window_coverage(counts: DataFrame, window_s: int, slide_s: int, started_at: str | None = None,
                    emitted_at: str | None = None) -> DataFrame:
    """Seconds each window really covers.

    Without ``emitted_at`` windows lie on the regular slide grid and are
    measured from ``started_at`` (``grid_coverage``); with it, ``counts`` holds
    recorded emits (component, task, slide_s, window_s, started_at and the
    ``emitted_at`` column) and each is measured from the emit n slides earlier
    (``tick_coverage``).
    """
    if emitted_at is None:
        if started_at is None:
            raise ValueError("grid coverage needs started_at")
        window_slots(window_s, slide_s)
        return grid_coverage(counts, window_s, started_at)
    return tick_coverage(counts.withColumnRenamed(emitted_at, "emitted_at"))
