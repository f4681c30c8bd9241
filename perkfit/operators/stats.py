"""Exact distribution statistics of user features without sorting them in one task.

Quantiles and ranks come from a histogram: users are counted per
(feature, value), and a running sum over each feature's distinct values gives
``below``, the number of users under a value.  The running sum is two-level,
so that no task orders all distinct values of a feature:

1. each feature's value range is cut into buckets at approximate quantiles
   (one small aggregation; the cut points are a fixed-size broadcast row), so
   buckets follow the value order;
2. per (feature, bucket) totals form a small table whose running sum gives
   each bucket's offset;
3. within each (feature, bucket), a window orders only that bucket's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per feature for the two-level running sum.
BUCKETS = 256


def value_histogram(long: DataFrame, buckets: int = BUCKETS, users: Column | None = None) -> DataFrame:
    """Per (feature_name, feature_value) of a long table: ``ties``, ``below`` and ``n``.

    ``long`` has columns ``feature_name`` and ``feature_value`` (non-NULL).  ``users`` is how many users a row
    counts for; a value of no user has its place in the order all the same.
    """
    counts = long.groupBy("feature_name", "feature_value").agg(
        (F.count(F.lit(1)) if users is None else F.sum(users)).alias("ties"))
    if buckets > 1:
        probs = [(k + 1) / buckets for k in range(buckets - 1)]
        cuts = counts.groupBy("feature_name").agg(
            F.percentile_approx("feature_value", probs, 10 * buckets).alias("_cuts"))
        position = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col("feature_value"))), F.lit(0))
        bucketed = (counts.join(F.broadcast(cuts), "feature_name", "left")
                    .withColumn("_bucket", position).drop("_cuts"))
    else:
        bucketed = counts.withColumn("_bucket", F.lit(0))
    totals = bucketed.groupBy("feature_name", "_bucket").agg(F.sum("ties").alias("_bucket_n"))
    by_feature = Window.partitionBy("feature_name")
    offsets = totals.select(
        "feature_name", "_bucket",
        F.coalesce(F.sum("_bucket_n").over(by_feature.orderBy("_bucket")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_bucket_n").over(by_feature).alias("n"))
    within = Window.partitionBy("feature_name", "_bucket").orderBy("feature_value").rowsBetween(
        Window.unboundedPreceding, -1)
    return (bucketed.join(F.broadcast(offsets), ["feature_name", "_bucket"])
            .select("feature_name", "feature_value", "ties", "n",
                    (F.col("_offset") + F.coalesce(F.sum("ties").over(within), F.lit(0))).alias("below")))


def _holds_position(idx):
    """The histogram row whose run of tied users covers 0-based position ``idx``."""
    return (F.col("below") <= idx) & (idx < F.col("below") + F.col("ties"))


def exact_quantiles(long: DataFrame, probs: list[float]) -> DataFrame:
    """``feature_name, q_<i>`` per feature: linear interpolation at position ``p·(n-1)``."""
    hist = value_histogram(long)
    aggs = []
    for i, p in enumerate(probs):
        pos = F.col("n") - 1
        lo = F.floor(pos * p)
        hi = F.ceil(pos * p)
        aggs += [F.max(F.when(_holds_position(lo), F.col("feature_value"))).alias(f"_lo{i}"),
                 F.max(F.when(_holds_position(hi), F.col("feature_value"))).alias(f"_hi{i}"),
                 F.max(pos * p - lo).alias(f"_frac{i}")]
    per = hist.groupBy("feature_name").agg(*aggs)
    return per.select("feature_name", *[
        (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q_{i}")
        for i in range(len(probs))])
