"""Leaderboards that forget: late posts don't count, and old slots leave the state.

Counts by slot are kept in Spark's state store. The watermark follows the newest
creation time less the allowed lateness; when it passes a slot's end, the slot is
final, its state is released and posts that still come for it are dropped. Each
micro-batch stores the slots that it changed, and rankings are made of the stored
slots, so the state is as small as the lateness however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlines.operators.counts import windows_from_slots
from trendlines.operators.rankings import top_n
from trendlines.streaming.batches import read_hours, write_hours
from trendlines.streaming.clock import EVENT, assign_time
from trendlines.streaming.leaderboards import Board, hour_of, slot_schema


def run_bounded_board(posts: DataFrame, board: Board, out: str, checkpoint: str, lateness: str = "10 minutes",
                      ts: str = "created_at", trigger: dict | None = None) -> StreamingQuery:
    """Count a stream of posts by slot, without those that come later than ``lateness``.

    With the same ``out`` and ``checkpoint`` a stopped stream continues. A replayed
    micro-batch stores the same counts again. With the default trigger the
    call returns when the input present at its start is processed.
    """
    key = board.key
    events = board.extract(assign_time(posts, EVENT, lateness, ts))
    counted = (events.groupBy(F.window("ts", f"{board.slide_s} seconds").alias("slot"), key).agg(F.count(F.lit(1)).alias("count"))
               .select(F.unix_micros("slot.start").alias("slot_us"), key, "count"))

    def store(changed: DataFrame, batch_id: int) -> None:
        write_hours(changed, hour_of(F.col("slot_us")), f"{out}/slots", batch_id)

    trigger = trigger or {"availableNow": True}
    query = (counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(store).trigger(**trigger).start())
    if trigger.get("availableNow"):
        query.awaitTermination()
    return query


def bounded_rankings(spark: SparkSession, out: str, board: Board) -> DataFrame:
    """The ranking of every window so far: horizon, window_end, rank, key, count."""
    key = board.key
    # A slot's count only grows, so the highest stored one is the newest.
    slots = (read_hours(spark, f"{out}/slots", None, slot_schema(key))
             .groupBy("slot_us", key).agg(F.max("count").alias("count")))
    ranked = top_n(windows_from_slots(slots, [key], board.offsets(), board.slide_s), board.n, ("horizon", "window_end"), key=key)
    return ranked.select("horizon", "window_end", F.col("rank").cast("int").alias("rank"), key, "count")
