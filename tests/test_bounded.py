"""A stream with a bounded lateness drops late posts and releases what is final."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from trendlines.session import use_utc
from trendlines.streaming import bounded
from trendlines.streaming.jobs import HASHTAGS_5

NOON = datetime(2024, 3, 9, 12, tzinfo=timezone.utc)


def test_late_posts_are_dropped_and_state_is_released(spark, scratch):
    use_utc(spark)
    schema = "post_id long, text string, created_at timestamp"
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/posts*")

    def arrive(*posts: tuple[int, str]) -> dict:
        rows = [(1, text, NOON + timedelta(minutes=minute)) for minute, text in posts]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/posts")
        query = bounded.run_bounded_board(stream, HASHTAGS_5, f"{scratch}/out", f"{scratch}/checkpoint")
        done = [p["stateOperators"][0] for p in query.recentProgress if p["stateOperators"]]
        return {"kept": done[-1]["numRowsTotal"], "dropped": sum(s["numRowsDroppedByWatermark"] for s in done)}

    assert arrive(*[(i, f"#a #tag{i}") for i in range(20)]) == {"kept": 22, "dropped": 0}
    # Ten minutes before the newest post is 12:09; the late post at 12:02 is not counted, the one at 12:15 is.
    assert arrive((2, "#a"), (15, "#a"))["dropped"] == 1
    # An hour later all earlier slots are final.
    assert arrive((80, "#b")) == {"kept": 1, "dropped": 0}
    found = {(r["window_end"].astimezone(timezone.utc), r["hashtag"]): r["count"] for r in bounded.bounded_rankings(spark, f"{scratch}/out", HASHTAGS_5).collect()}
    assert found[NOON + timedelta(minutes=5), "A"] == 5
    assert found[NOON + timedelta(minutes=18), "A"] == 6
    assert found[NOON + timedelta(minutes=81), "B"] == 1
