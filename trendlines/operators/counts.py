"""Tumbling slot counts and sliding-window counts.

A sliding window of ``window_s`` seconds advancing every ``slide_s`` seconds
covers ``window_s // slide_s`` whole slides. Windows are ``[end - length, end)``
with ``end`` a multiple of the slide since the Unix epoch; the counted length is
the whole number of slides (so a 10 s window sliding by 3 s counts 9 s).

Counts are computed in two aggregations: first each key's count per slot (a
tumbling window, partially aggregated before the shuffle), then each window's
total from its slots. Only the slot counts, not the events, are copied once per
window they belong to, so the expansion is bounded by keys x slots, however hot
a key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlines.functions.timefmt import MICROS, floor_to, from_micros


def window_slots(window_s: int, slide_s: int) -> int:
    """Number of whole slides in a window; a window needs at least two."""
    if slide_s < 1:
        raise ValueError(f"slide must be at least 1 second, got {slide_s}")
    slots = window_s // slide_s
    if slots < 2:
        raise ValueError(
            f"a sliding window needs at least two slides: {window_s} s by {slide_s} s")
    return slots


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _slot_counts_us(events: DataFrame, keys: list[str], ts: str, slot_s: int) -> DataFrame:
    return (events
            .select(floor_to(ts, slot_s).alias("slot_us"), *keys)
            .groupBy("slot_us", *keys)
            .agg(F.count(F.lit(1)).alias("count")))


def slot_counts(events: DataFrame, key: str | Sequence[str], ts: str = "ts",
                slot_s: int = 60) -> DataFrame:
    """Count per key per tumbling slot ``[slot_start, slot_start + slot_s)``.

    Columns: slot_start, slot_end, the key columns, count. Only slots with at
    least one event give rows.
    """
    if slot_s < 1:
        raise ValueError(f"slot must be at least 1 second, got {slot_s}")
    keys = _keys(key)
    return (_slot_counts_us(events, keys, ts, slot_s)
            .select(from_micros(F.col("slot_us")).alias("slot_start"),
                    from_micros(F.col("slot_us") + slot_s * MICROS).alias("slot_end"),
                    *keys, "count"))


def _window_offsets(horizons: Sequence[tuple[int, int]], extra: int) -> Column:
    # Constant array of (label, i, counted): a slot contributes to the windows
    # ending i slides after its start, for i = 1..slots (+ extra, not counted).
    return F.array(*[
        F.struct(F.lit(label).alias("horizon"), F.lit(i).alias("i"),
                 F.lit(i <= slots).alias("counted"))
        for label, slots in horizons for i in range(1, slots + extra + 1)
    ])


def windows_from_slots(slots: DataFrame, keys: list[str], horizons: Sequence[tuple[int, int]],
                       slide_s: int, with_expiry: bool = False) -> DataFrame:
    """Window totals from slot counts (slot_us, keys..., count).

    ``horizons`` are (label, slots per window). Each slot count is copied to the
    windows it belongs to and summed. Columns: horizon, window_end, keys..., count.
    """
    slide_us = slide_s * MICROS
    spread = slots.select("slot_us", *keys, "count",
                          F.inline(_window_offsets(horizons, 1 if with_expiry else 0)))
    end_us = F.col("slot_us") + F.col("i") * F.lit(slide_us)
    counted = F.when(F.col("counted"), F.col("count")).otherwise(F.lit(0))
    return (spread
            .groupBy("horizon", end_us.alias("end_us"), *keys)
            .agg(F.sum(counted).cast("bigint").alias("count"))
            .select("horizon", from_micros(F.col("end_us")).alias("window_end"), *keys, "count"))


def _rolling(events: DataFrame, keys: list[str], ts: str,
             horizons: Sequence[tuple[int, int]], slide_s: int,
             with_expiry: bool) -> DataFrame:
    slots = _slot_counts_us(events, keys, ts, slide_s)
    return windows_from_slots(slots, keys, horizons, slide_s, with_expiry)


def rolling_counts(events: DataFrame, key: str | Sequence[str], ts: str = "ts",
                   window_s: int = 300, slide_s: int = 60) -> DataFrame:
    """Each key's count over the last window at every slide.

    Columns: window_end, the key columns, count. A row for every window with a
    positive count, partly filled windows at the start and the windows after
    the last event included.
    """
    keys = _keys(key)
    slots = window_slots(window_s, slide_s)
    return _rolling(events, keys, ts, [(window_s, slots)], slide_s, False).drop("horizon")


def rolling_counts_with_expiry(events: DataFrame, key: str | Sequence[str], ts: str = "ts",
                               window_s: int = 300, slide_s: int = 60) -> DataFrame:
    """``rolling_counts`` plus one ``count = 0`` row at the first window a key has left.

    A key's window ending at E gets a zero row when its count there is 0 while
    the window ending at E - slide had a positive count: that is when a counter
    reports a key one last time before forgetting it.
    """
    keys = _keys(key)
    slots = window_slots(window_s, slide_s)
    return _rolling(events, keys, ts, [(window_s, slots)], slide_s, True).drop("horizon")


def rolling_counts_by_horizon(events: DataFrame, key: str | Sequence[str], ts: str = "ts",
                              windows_s: Sequence[int] = (300, 600, 1200),
                              slide_s: int = 60, label: str = "window_minutes",
                              label_unit_s: int = 60) -> DataFrame:
    """Rolling counts at several window lengths sharing one slide, in one table.

    The slot counts are computed once and feed all horizons in one aggregation.
    Columns: ``label`` (window length in ``label_unit_s`` units), window_end,
    the key columns, count.
    """
    keys = _keys(key)
    horizons = [(w // label_unit_s, window_slots(w, slide_s)) for w in windows_s]
    return (_rolling(events, keys, ts, horizons, slide_s, False)
            .withColumnRenamed("horizon", label)
            .withColumn(label, F.col(label).cast("int")))


def window_ends(events: DataFrame, ts: str = "ts", window_s: int = 300,
                slide_s: int = 60) -> DataFrame:
    """The distinct ends of the windows that hold at least one event: window_end.

    Only the distinct occupied slots are expanded, so the work is bounded by
    the number of slots, not events or keys.
    """
    slots = window_slots(window_s, slide_s)
    occupied = events.select(floor_to(ts, slide_s).alias("slot_us")).distinct()
    spread = occupied.select("slot_us", F.explode(F.sequence(F.lit(1), F.lit(slots))).alias("i"))
    ends = spread.select((F.col("slot_us") + F.col("i") * F.lit(slide_s * MICROS))
                         .alias("end_us")).distinct()
    return ends.select(from_micros(F.col("end_us")).alias("window_end"))


def counts_with_previous(events: DataFrame, key: str, ts: str = "ts",
                         windows_s: Sequence[int] = (300, 600, 1200), slide_s: int = 60) -> DataFrame:
    """Each key's count in every window and in the window of the same length just before.

    Columns: window_minutes, window_end, key, count, previous_count. One
    aggregation of the slot counts gives both, so no table is joined with itself.
    """
    slots = _slot_counts_us(events, [key], ts, slide_s)
    sizes = [(w // 60, window_slots(w, slide_s)) for w in windows_s]
    offsets = F.array(*[F.struct(F.lit(label).alias("window_minutes"), F.lit(i).alias("i"), F.lit(i <= n).alias("current"))
                        for label, n in sizes for i in range(1, 2 * n + 1)])
    spread = slots.select("slot_us", key, "count", F.inline(offsets))
    end_us = F.col("slot_us") + F.col("i").cast("bigint") * F.lit(slide_s * MICROS)
    total = lambda which: F.sum(F.when(which, F.col("count")).otherwise(0)).cast("bigint")
    return (spread.groupBy("window_minutes", end_us.alias("end_us"), key)
            .agg(total(F.col("current")).alias("count"), total(~F.col("current")).alias("previous_count"))
            .select("window_minutes", from_micros(F.col("end_us")).alias("window_end"), key, "count", "previous_count"))
