"""Handling repeated and late deliveries of posts.

The feed may deliver a post more than once (exact copies, or re-sends with a
later arrival time and a higher retweet count) and may deliver it late. These
operators reduce deliveries to one row per post and audit lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlines.functions.timefmt import MICROS
from trendlines.session import write_table

POST_COLUMNS = ("post_id", "username", "screen_name", "text", "created_at",
                "received_at", "retweet_count")


def latest_deliveries(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per post: the delivery with the latest arrival, then the highest
    retweet count (null lowest). All columns of the kept row are returned.

    Remaining ties are broken by the other columns, highest first, so the
    choice is deterministic. The reduction is associative and commutative, so
    merging the same rows again, in any order or batch split, gives the same
    table.
    """
    cols = [c for c in posts.columns if c != key]
    first = ["received_at", "retweet_count"]
    order = first + [c for c in cols if c not in first]
    winner = F.max(F.struct(*order))
    return (posts.groupBy(key).agg(winner.alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def merge_deliveries(table: DataFrame, batch: DataFrame, key: str = "post_id") -> DataFrame:
    """Merge a batch of deliveries into a post table by the same rule."""
    return latest_deliveries(table.unionByName(batch.select(*table.columns)), key)


def late_posts(posts: DataFrame, lateness_s: int = 600, partitions: int | None = None) -> DataFrame:
    """Posts that an event-time watermark of ``lateness_s`` would drop.

    A row's mark is the largest creation time among rows that arrived strictly
    earlier, minus the lateness; it is late when it was created before its
    mark. Columns: post_id, created_at, received_at, mark, delay_s.

    The running maximum over arrival time is computed without a global sort in
    one task: rows are range-partitioned by arrival time, each partition takes
    the maximum of earlier partitions (a table of one row per partition) and
    a running maximum within itself.
    """
    spark = posts.sparkSession
    # At least as many ranges as input splits, so each range stays the size of
    # a split and its sort fits in a task however large the table grows.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          posts.rdd.getNumPartitions())
    ranged = (posts.select("post_id", "created_at", "received_at")
              .repartitionByRange(n, "received_at")
              .withColumn("_part", F.spark_partition_id()))
    # The partition id is fixed once: later reads reuse the written rows.
    ranged = write_table(ranged, "posts-by-arrival")
    per_part = ranged.groupBy("_part").agg(F.max("created_at").alias("_part_max"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_part.select("_part", F.max("_part_max").over(before).alias("_prior_max"))
    within = (Window.partitionBy("_part").orderBy(F.unix_micros("received_at"))
              .rangeBetween(Window.unboundedPreceding, -1))
    seen = F.greatest(F.max("created_at").over(within), F.col("_prior_max"))
    lateness = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_s))
    marked = (ranged.join(F.broadcast(prior), "_part")
              .withColumn("_seen", seen)
              .where(F.col("_seen").isNotNull()))
    return (marked
            .withColumn("mark", F.col("_seen") - lateness)
            .where(F.col("created_at") < F.col("mark"))
            .select("post_id", "created_at", "received_at", "mark",
                    F.floor((F.unix_micros("_seen") - F.unix_micros("created_at")) / MICROS)
                    .cast("bigint").alias("delay_s")))
