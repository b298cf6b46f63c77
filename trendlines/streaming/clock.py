"""Choosing the clock a stream's windows follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT = "event"
ARRIVAL = "arrival"


def assign_time(posts: DataFrame, mode: str = EVENT, lateness: str | None = "0 seconds",
                ts: str = "created_at") -> DataFrame:
    """Set the time column the windows use and the watermark on it.

    ``event`` counts each post at its creation time, with ``lateness`` as the
    allowed delay: results can be replayed. ``arrival`` counts each post when it
    is processed, so a delayed post counts when it arrives and results depend
    on when the job ran. Without a ``lateness`` no watermark is set.
    """
    if mode == EVENT:
        timed = posts
    elif mode == ARRIVAL:
        timed = posts.withColumn(ts, F.current_timestamp())
    else:
        raise ValueError(f"mode must be '{EVENT}' or '{ARRIVAL}', got {mode!r}")
    return timed.withWatermark(ts, lateness) if lateness else timed
