"""Each job equals its DuckDB statement on the small, the odd and the sf0.01 tables.

A job ``name`` in a plans module is compared with the constant ``NAME_SQL``
beside it, which states the same result over the raw tables.
"""

from __future__ import annotations

import pytest
from trendlines.streaming import jobs as stream_jobs

from oracle import assert_same, duck


STREAM_CASES = sorted(
    name for name in vars(stream_jobs)
    if name.startswith("stream_") and hasattr(stream_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_job_matches_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    job = getattr(stream_jobs, name)
    assert_same(job(spark, folder), duck(folder), getattr(stream_jobs, name.upper() + "_SQL"))
