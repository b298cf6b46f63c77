"""Bursts equal the best of all sets of runs on short series."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from trendlines.operators import bursts

START = datetime(2024, 3, 9, 23, 55, tzinfo=timezone.utc)


def best_of_all(series: dict[str, list[int]]) -> set[tuple]:
    length = len(next(iter(series.values())))
    used = [i for i in range(length) if any(s[i] for s in series.values())]
    first, n = used[0], used[-1] - used[0] + 1
    totals = [sum(s[first + i] for s in series.values()) for i in range(n)]
    found = set()
    for key, counts in series.items():
        counts = counts[first:first + n]
        share = sum(counts) / sum(totals)
        gains = [c * math.log(2) - t * share for c, t in zip(counts, totals)]
        best = (0.0, 0, 0)
        for chosen in range(1 << n):
            runs = (chosen & ~(chosen << 1)).bit_count()
            value = round(sum(g for i, g in enumerate(gains) if chosen >> i & 1) - runs * math.log(n), 9)
            best = max(best, (value, -chosen.bit_count(), chosen))
        i = 0
        while i < n:
            end = i
            while best[2] >> end & 1:
                end += 1
            if end > i:
                found.add((key, first + i, first + end, sum(counts[i:end]), round(sum(gains[i:end]), 6)))
            i = end + 1
    return found


@pytest.mark.parametrize("seed", range(4))
def test_bursts_equal_the_best_set_of_runs(spark, seed):
    rng = random.Random(seed)
    series = {key: [rng.choice([0, 0, 1, 2, rng.randrange(40)]) for _ in range(11)] for key in ("A", "B,", "", "D", "E")}
    series["RARE"] = [0] * 10 + [1]
    rows = [(START + timedelta(minutes=i), key, count) for key, counts in series.items() for i, count in enumerate(counts) if count]
    slots = spark.createDataFrame(rows, "slot_start timestamp, hashtag string, count long")
    minute = timedelta(minutes=1)
    found = Counter((r["hashtag"], round((r["burst_start"].astimezone(timezone.utc) - START) / minute), round((r["burst_end"].astimezone(timezone.utc) - START) / minute),
                     r["count"], round(r["strength"], 6)) for r in bursts.bursts(slots, "hashtag").collect())
    assert found == Counter(best_of_all(series)) and found


def test_without_slots(spark):
    assert bursts.bursts(spark.createDataFrame([], "slot_start timestamp, hashtag string, count long"), "hashtag").count() == 0
