"""Bursts: stretches of time in which a key was used far more than usual.

A key's usual share is its part of all occurrences. In a slot with ``all``
occurrences, ``count`` of them the key's, twice the usual share explains the slot
better by ``count * ln 2 - all * share``, its gain. A burst is a run of slots, and
each one costs the logarithm of the number of slots, so that chance runs do not
pay. The bursts with the greatest sum are the best path of a model
with two states, found in one pass over a key's slots in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.functions.timefmt import MICROS, from_micros
from trendlines.session import write_table

LN_2 = math.log(2)


def best_runs(slots: list[tuple[int, int, int, int]], share: float, cost: float) -> list[tuple[int, int, int, float]]:
    """The runs with the greatest sum of gains less their costs; of equal ones those with the fewest slots.

    ``slots`` holds (number, count, all, all_before) for each slot that has the key, in
    order. Returns (first, last, count, gain) for each run. A run begins and ends
    at slots that have the key, as others gain nothing.
    """
    # Each state is (sum, -slots, runs); runs are linked to the ones before them.
    outside = (0.0, 0, None)
    inside = None
    before = None
    for slot in slots:
        number, count, total, earlier = slot
        gain = count * LN_2 - total * share
        started = (outside[0] - cost + gain, outside[1] - 1, (slot, slot, count, outside[2]))
        if inside is not None:
            skipped = earlier - before[3] - before[2]
            first, _, sum_, rest = inside[2]
            inside = (inside[0] - skipped * share + gain, inside[1] - (number - before[0]), (first, slot, sum_ + count, rest))
        inside = started if inside is None or started[:2] > inside[:2] else inside
        outside = inside if inside[:2] > outside[:2] else outside
        before = slot
    runs, found = outside[2], []
    while runs:
        first, last, count, runs = runs
        found.append((first[0], last[0], count, count * LN_2 - (last[3] + last[2] - first[3]) * share))
    return found[::-1]


def bursts(slots: DataFrame, key: str, slot_s: int = 60) -> DataFrame:
    """Bursts of every key from its counts by slot: key, burst_start, burst_end, count, strength.

    ``slots`` has slot_start, the key and count. A key has at most one row for each
    slot, so even the most frequent one is a short series; keys too rare
    for any burst are left out before their series are read.
    """
    counted = write_table(slots.select((F.unix_micros("slot_start") / (slot_s * MICROS)).cast("bigint").alias("slot"), key, "count"), "burst-slots")
    # One row for each slot of time: a sum in order is cheap here.
    totals = write_table(counted.groupBy("slot").agg(F.sum("count").alias("all"))
                         .withColumn("all_before", F.sum("all").over(Window.orderBy("slot")) - F.col("all")), "slot-totals")
    span = totals.agg(F.min("slot"), F.max("slot"), F.sum("all")).first()
    length, everything = (span[1] - span[0] + 1, span[2]) if span[2] else (1, 1)
    cost = math.log(length)
    frequent = (counted.withColumn("uses", F.sum("count").over(Window.partitionBy(key)))
                .where(F.col("uses") * LN_2 > cost).select("slot", key, "count", "uses"))
    series = frequent.join(totals, "slot").repartition(key).sortWithinPartitions(key, "slot")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, uses, held = None, 0, []

        def out(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["name", "first", "last", "count", "strength"])

        def runs() -> list[tuple]:
            return [(name, *run) for run in best_runs(held, uses / everything, cost)] if held else []

        for batch in batches:
            found = []
            for one, its_uses, *slot in zip(*(c.to_pylist() for c in batch.columns)):
                if one != name:
                    found += runs()
                    name, uses, held = one, its_uses, []
                held.append(tuple(slot))
            yield out(found)
        yield out(runs())

    made = (series.select(key, "uses", "slot", "count", "all", "all_before")
            .mapInArrow(find, "name string, first bigint, last bigint, count bigint, strength double"))
    return made.select(F.col("name").alias(key), from_micros(F.col("first") * F.lit(slot_s * MICROS)).alias("burst_start"),
                       from_micros((F.col("last") + 1) * F.lit(slot_s * MICROS)).alias("burst_end"), "count", "strength")
