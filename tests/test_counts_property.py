"""Rolling counts equal a brute-force count over random events (events are generated)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendlines.operators import counts

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

events = st.lists(st.tuples(st.sampled_from(["a", "b", "", "é"]),
                            st.integers(min_value=0, max_value=10_000_000)),
                  min_size=1, max_size=200)
shapes = st.sampled_from([(9, 3), (10, 3), (300, 60), (7, 2), (20, 5)])


def brute(rows, window_s, slide_s, expiry):
    length_us = window_s // slide_s * slide_s * 1_000_000
    slide_us = slide_s * 1_000_000
    got = Counter()
    ends = set()
    for key, us in rows:
        first = (us // slide_us + 1) * slide_us
        end = first
        while end - length_us <= us:
            got[(end, key)] += 1
            end += slide_us
        ends.add((end, key))
    out = {k: v for k, v in got.items()}
    if expiry:
        for end, key in ends:
            out.setdefault((end, key), 0)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events, shapes, st.booleans())
def test_rolling_counts_match_brute_force(spark, rows, shape, expiry):
    window_s, slide_s = shape
    df = spark.createDataFrame(
        [(k, EPOCH + dt.timedelta(microseconds=us)) for k, us in rows], "obj string, ts timestamp")
    op = counts.rolling_counts_with_expiry if expiry else counts.rolling_counts
    got = {(r["end_us"], r["obj"]): r["count"]
           for r in op(df, "obj", "ts", window_s, slide_s)
           .selectExpr("unix_micros(window_end) AS end_us", "obj", "count").collect()}
    assert got == brute(rows, window_s, slide_s, expiry)
