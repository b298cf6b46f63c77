"""Which keys belong together, judged by the items that have both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def related_keys(uses: DataFrame, item: str, key: str, n: int = 5) -> DataFrame:
    """The N keys most related to each key: key, rank, related, common, score.

    ``common`` counts the items with both keys and ``score`` is its share of the
    items with at least one of them. Ties go to more common items, then to the
    smaller name. Repeated uses count once; keys that share no item give no row.

    Pairs are formed within an item, one row at a time, and counted before they
    are shuffled, so a key that most items have costs no more than its uses.
    """
    used = uses.select(item, key).distinct()
    totals = used.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    sets = used.groupBy(item).agg(F.sort_array(F.collect_list(key)).alias("keys")).where(F.size("keys") > 1)
    firsts = sets.select("keys", F.posexplode("keys").alias("at", "low"))
    pairs = (firsts.select("low", F.explode(F.slice("keys", F.col("at") + 2, F.size("keys"))).alias("high"))
             .groupBy("low", "high").agg(F.count(F.lit(1)).alias("common")))
    sized = (pairs.join(totals.select(F.col(key).alias("low"), F.col("n").alias("n_low")), "low")
             .join(totals.select(F.col(key).alias("high"), F.col("n").alias("n_high")), "high"))
    score = F.col("common") / (F.col("n_low") + F.col("n_high") - F.col("common"))
    both_ways = F.array(F.struct(F.col("low").alias(key), F.col("high").alias("related")),
                        F.struct(F.col("high").alias(key), F.col("low").alias("related")))
    scored = sized.select("common", score.alias("score"), F.inline(both_ways))
    order = Window.partitionBy(key).orderBy(F.desc("score"), F.desc("common"), "related")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select(key, "rank", "related", "common", "score"))
