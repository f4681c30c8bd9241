"""The perk e-mail test: read-outs per segment and arm, significance, and arm splits.

Campaign rows sent twice are counted once.  Every row counts under its
user's segment ('unassigned' when the user has none) and under 'all'.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT_ALL = "all"
SEGMENT_NONE = "unassigned"


def campaign_by_segment(campaign: DataFrame, assignment: DataFrame) -> DataFrame:
    """Distinct campaign rows with a ``segment`` column, each row also under 'all'."""
    seg = assignment.select("user_id", "rule_based_segment")
    rows = campaign.distinct().join(seg, "user_id", "left")
    own = F.coalesce(F.col("rule_based_segment"), F.lit(SEGMENT_NONE))
    return rows.withColumn("segment", F.explode(F.array(own, F.lit(SEGMENT_ALL)))).drop("rule_based_segment")


def _ratio(part, whole):
    return F.try_divide(part.cast("double"), whole)


def campaign_readout(campaign: DataFrame, assignment: DataFrame) -> DataFrame:
    """Open rate, sign-up rate, revenue, cost, ROI and incremental ROI per segment and arm."""
    per = (campaign_by_segment(campaign, assignment)
           .groupBy("segment", "arm")
           .agg(F.count(F.lit(1)).alias("users"),
                _ratio(F.count_if(F.col("email_opened")), F.count("email_opened")).alias("open_rate"),
                _ratio(F.count_if(F.col("perk_signed_up")), F.count("perk_signed_up")).alias("signup_rate"),
                F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
                F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd")))
    per = per.withColumn("roi", F.try_divide(F.col("revenue_usd") - F.col("cost_usd"), F.col("cost_usd")))
    # Each window partition holds the (at most two) arms of one segment.
    by_segment = Window.partitionBy("segment")
    treated = F.max(F.when(F.col("arm") == "treatment", F.col("roi"))).over(by_segment)
    control = F.max(F.when(F.col("arm") == "control", F.col("roi"))).over(by_segment)
    return per.withColumn("incremental_roi", treated - control)


@F.pandas_udf(T.DoubleType())
def two_sided_p_value(z: pd.Series) -> pd.Series:
    """Two-sided normal tail probability 2·(1 − Φ(|z|)) = erfc(|z| / √2)."""
    return z.abs().map(lambda v: math.erfc(v / math.sqrt(2.0)) if pd.notna(v) else None).astype("float64")


def campaign_significance(campaign: DataFrame, assignment: DataFrame) -> DataFrame:
    """Sign-up lift of treatment over control per segment, with a two-proportion z-test."""
    rows = campaign_by_segment(campaign, assignment).filter(F.col("perk_signed_up").isNotNull())
    t, c = F.col("arm") == "treatment", F.col("arm") == "control"
    per = rows.groupBy("segment").agg(
        F.count_if(t).alias("n_t"), F.count_if(c).alias("n_c"),
        F.count_if(t & F.col("perk_signed_up")).alias("_s_t"),
        F.count_if(c & F.col("perk_signed_up")).alias("_s_c"))
    p_t = _ratio(F.col("_s_t"), F.col("n_t"))
    p_c = _ratio(F.col("_s_c"), F.col("n_c"))
    pooled = _ratio(F.col("_s_t") + F.col("_s_c"), F.col("n_t") + F.col("n_c"))
    defined = (F.col("n_t") > 0) & (F.col("n_c") > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("n_t") + 1.0 / F.col("n_c")))
    out = per.select("segment", "n_t", "n_c", p_t.alias("p_t"), p_c.alias("p_c"),
                     (p_t - p_c).alias("lift"),
                     F.when(defined, (p_t - p_c) / se).alias("z"))
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), two_sided_p_value(F.col("z"))))


def arm_split(assignment: DataFrame, seed: int = 42, bucket_bits: int = 12) -> DataFrame:
    """Split each segment's users into treatment and control halves, repeatably from ``seed``.

    Each user draws a pseudo-random 64-bit key from (seed, user_id), which
    fixes a uniformly random order within the segment; every other position
    goes to treatment, so the arms differ by at most one user.  Positions are
    computed without ordering a whole segment in one task: users are counted
    per (segment, key bucket), a running sum over that small count table
    (segments × ``2**bucket_bits`` rows, broadcast; buckets are the
    top bits of the key, so they follow the key order) gives each bucket's offset, and a
    window over each (segment, bucket) numbers its few users.  The result
    depends only on the seed and the input, not on partitioning.
    """
    keyed = (assignment.select("user_id", "rule_based_segment")
             .withColumn("_key", F.xxhash64(F.lit(seed), F.col("user_id")))
             .withColumn("_bucket", F.shiftright(F.col("_key"), 64 - bucket_bits)))
    counts = keyed.groupBy("rule_based_segment", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("rule_based_segment").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("rule_based_segment", "_bucket",
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("rule_based_segment", "_bucket").orderBy("_key", "user_id")
    positioned = (keyed.join(F.broadcast(offsets), ["rule_based_segment", "_bucket"])
                  .withColumn("_pos", F.col("_offset") + F.row_number().over(within)))
    # In a segment of odd size the seed decides which arm gets one user more.
    first = F.pmod(F.xxhash64(F.lit(seed), F.col("rule_based_segment")), F.lit(2))
    arm = F.when(F.col("_pos") % 2 == first, F.lit("treatment")).otherwise(F.lit("control"))
    return positioned.select("user_id", "rule_based_segment", arm.alias("arm"))
