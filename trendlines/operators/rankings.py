"""Rankings: top N per group, upserts of counter updates, merging and packing.

Rankings are ordered by count descending, then key ascending in binary string
order, so every ranking is deterministic. A ranking keeps at most N rows even
when counts tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlines.functions.timefmt import MICROS, banner_time, from_micros


def check_n(n: int) -> int:
    if n < 1:
        raise ValueError(f"a ranking needs N >= 1, got {n}")
    return n


def require_rankable(df: DataFrame, key: str = "obj", count: str = "count") -> DataFrame:
    """Fail the job on a row a ranker must reject: a null key or a negative count."""
    bad = F.col(key).isNull() | (F.col(count) < 0)
    return df.where(F.when(bad, F.raise_error(
        F.concat(F.lit("invalid ranking row: key="), F.coalesce(F.col(key), F.lit("null")),
                 F.lit(", count="), F.col(count).cast("string")))).otherwise(F.lit(True)))


def rank_within(by: Sequence[str], key: str, count: str = "count") -> Column:
    """1-based rank by count descending, then key ascending, within ``by``."""
    w = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(key).asc())
    return F.row_number().over(w)


def top_n(counts: DataFrame, n: int = 10, by: Sequence[str] = ("window_end",),
          key: str = "obj", count: str = "count", rank: str = "rank") -> DataFrame:
    """The N highest counts per group, with a 1-based ``rank`` column.

    Extra columns are carried. With a constant N Spark plans a partial group
    limit before the shuffle, so at most N rows per group leave each task.
    Adding a shard column to ``by`` gives partial (per-shard) rankings.
    """
    check_n(n)
    return (counts.withColumn(rank, rank_within(by, key, count))
            .where(F.col(rank) <= n))


def top_n_varying(counts: DataFrame, n: Column, n_max: int, by: Sequence[str],
                  key: str = "obj", count: str = "count", rank: str = "rank") -> DataFrame:
    """Top N where N depends on the group (``n`` is a column, at most ``n_max``)."""
    return top_n(counts, n_max, by, key, count, rank).where(F.col(rank) <= n)


def latest_counts(updates: DataFrame, order: str = "seq", by: Sequence[str] = (),
                  key: str = "obj", count: str = "count") -> DataFrame:
    """Upsert by key: per group and key, the newest update's count replaces older ones.

    Counts are never added; a later lower count wins over an earlier higher
    one. ``order`` must be unique per key. Columns: by..., key, count, order.
    """
    newest = F.max_by(F.struct(F.col(count).alias(count), F.col(order).alias(order)), F.col(order))
    return (updates.groupBy(*by, key).agg(newest.alias("_newest"))
            .select(*by, key, f"_newest.{count}", f"_newest.{order}"))


def prune_zero_counts(rankings: DataFrame, count: str = "count") -> DataFrame:
    """Drop expired entries (count 0)."""
    return rankings.where(F.col(count) > 0)


def merge_rankings(partials: DataFrame | Sequence[DataFrame], order: str = "seq", n: int = 10,
                   by: Sequence[str] = ("window_end",), key: str = "obj",
                   count: str = "count") -> DataFrame:
    """Combine separately computed rankings (shards, feeds, re-runs) into one top N.

    The newest entry per key wins, zeros are dropped, then the top N is taken.
    The result does not depend on how the entries are split into tables.
    """
    tables = [partials] if isinstance(partials, DataFrame) else list(partials)
    merged = tables[0]
    for t in tables[1:]:
        merged = merged.unionByName(t, allowMissingColumns=True)
    latest = latest_counts(merged, order, by, key, count)
    return top_n(prune_zero_counts(latest, count), n, by, key, count)


def ranking_snapshots(rankings: DataFrame, by: Sequence[str] = ("window_end",),
                      key: str = "obj", count: str = "count",
                      entries: str = "entries") -> DataFrame:
    """One row per ranking holding the ordered array of (rank, key, count).

    A ranking has at most N rows, so each packed array is bounded by N.
    """
    item = F.struct(F.col("rank").cast("int").alias("rank"), F.col(key).alias(key),
                    F.col(count).alias(count))
    return rankings.groupBy(*by).agg(F.array_sort(F.collect_list(item)).alias(entries))


def report_block(window_end: Column, items: Column, key: str, count: str) -> Column:
    """A text block: banner with the time, 'key : count' lines in rank order, blank line."""
    lines = F.transform(items, lambda e: F.concat(e[key], F.lit(" : "),
                                                  e[count].cast("string"), F.lit("\n")))
    return F.concat(F.lit("----------- Rankings: "), banner_time(window_end),
                    F.lit("-----------\n"), F.array_join(lines, ""), F.lit("\n"))


def ranking_report(rankings: DataFrame, by: Sequence[str] = ("window_end",),
                   key: str = "obj", count: str = "count", time: str = "window_end") -> DataFrame:
    """One text block per ranking: columns by..., report."""
    packed = ranking_snapshots(rankings, by, key, count, "_entries")
    return packed.select(*by, report_block(F.col(time), F.col("_entries"), key, count)
                         .alias("report"))


def emit_times(window_end: Column, slide_us: Column, emit_s: int) -> Column:
    """Array of the multiples of ``emit_s`` in ``[window_end, window_end + slide)``."""
    if emit_s < 1:
        raise ValueError(f"emit period must be at least 1 second, got {emit_s}")
    emit_us = F.lit(emit_s * MICROS)
    start = F.unix_micros(window_end)
    first = start + F.pmod(-start, emit_us)
    last_in = start + slide_us - F.lit(1)
    last = last_in - F.pmod(last_in, emit_us)
    times = F.transform(F.sequence(first, last, emit_us), from_micros)
    return F.when(first <= last, times).otherwise(F.array().cast("array<timestamp>"))


def resample_rankings(rankings: DataFrame, slide_s: int | Column, emit_s: int = 2,
                      time: str = "window_end", emitted: str = "emitted_at") -> DataFrame:
    """Repeat each ranking row at every report time until the next slide.

    Report times are the multiples of ``emit_s`` since the epoch within
    ``[window_end, window_end + slide)``; ``slide_s`` may be a column.
    """
    slide = F.lit(slide_s) if isinstance(slide_s, int) else slide_s
    slide_us = slide.cast("bigint") * F.lit(MICROS)
    return rankings.withColumn(emitted, F.explode(emit_times(F.col(time), slide_us, emit_s)))
