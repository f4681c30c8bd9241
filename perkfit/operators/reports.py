"""Segment reports and feature statistics.

All reports aggregate the one-row-per-user tables; their outputs have one
row per segment, per feature or per pair of features, so the small windows
used for shares and ranks run over bounded inputs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkfit.config import PROFILE_FEATURES
from perkfit.functions.columns import round_half_up
from perkfit.functions.text import name_key
from perkfit.operators.features import FEATURES, numeric_features
from perkfit.operators.stats import exact_quantiles


def share_of_total(counts: DataFrame, col: str, places: int = 1) -> Column:
    """Each row's ``col`` as a percentage of the column total, rounded half-up.

    For small aggregated tables only (one row per segment, type, ...): the
    total is a window over all rows, which Spark evaluates in one task.
    """
    return round_half_up(100.0 * F.col(col) / F.sum(col).over(Window.partitionBy()), places)


def segment_summary(assignment: DataFrame) -> DataFrame:
    """Users per segment and their share of all assigned users, largest first."""
    counts = (assignment.groupBy("rule_based_segment", "segment_label", "assigned_perk")
              .agg(F.count(F.lit(1)).alias("user_count")))
    return (counts.withColumn("user_share_pct", share_of_total(counts, "user_count"))
            .orderBy(F.desc("user_count"), F.asc("rule_based_segment")))


def segment_profile(segmented: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """Mean of each profiled feature per segment (NULLs skipped), rounded to 2 places."""
    return (segmented.groupBy("rule_based_segment")
            .agg(*[round_half_up(F.avg(c), 2).alias(c) for c in cols])
            .orderBy("rule_based_segment"))


def segment_feature_means(segmented: DataFrame, features: list[str]) -> DataFrame:
    """Per (segment, numeric feature): users with a value and their unrounded mean."""
    long = (segmented.select("rule_based_segment", *[F.col(c).cast("double").alias(c) for c in features])
            .unpivot("rule_based_segment", features, "feature_name", "value"))
    return (long.groupBy("rule_based_segment", "feature_name")
            .agg(F.count("value").alias("users_with_value"), F.avg("value").alias("mean_value")))


def segment_demographics(segmented: DataFrame) -> DataFrame:
    """Size, average age and shares of women, married users and parents per segment."""
    users = F.count(F.lit(1))
    return (segmented.groupBy("rule_based_segment")
            .agg(users.alias("users"),
                 F.avg("age_at_dataset_end").alias("avg_age"),
                 (F.count_if(F.lower("gender") == "f") / users).alias("female_share"),
                 (F.count_if(F.col("married")) / users).alias("married_share"),
                 (F.count_if(F.col("has_children")) / users).alias("children_share")))


def segment_by_country(segmented: DataFrame) -> DataFrame:
    """Segment mix per normalised home country (NULL is its own country)."""
    counts = (segmented.withColumn("country", name_key("home_country"))
              .groupBy("country", "rule_based_segment").agg(F.count(F.lit(1)).alias("users")))
    # One window partition per country over its (at most five) segment rows.
    per_country = Window.partitionBy("country")
    return counts.withColumn("share_of_country", F.col("users") / F.sum("users").over(per_country))


def _all_features(features: DataFrame, cols) -> DataFrame:
    """One row per feature name, so that reports list every feature even without users."""
    return features.sparkSession.createDataFrame([(c,) for c in cols], "feature_name string")


def feature_coverage(features: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """Per feature: users with no value, their share, and distinct non-NULL values.

    Values are compared through their text form in one (feature, value)
    aggregation, which avoids one ``count(DISTINCT)`` per column.
    """
    pairs = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.feature_name", "p.value")
    per_value = pairs.groupBy("feature_name", "value").agg(F.count(F.lit(1)).alias("users"))
    counted = per_value.groupBy("feature_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("users")).otherwise(0)).alias("null_users"),
        F.sum("users").alias("all_users"),
        F.count("value").alias("distinct_values"))
    out = _all_features(features, cols).join(counted, "feature_name", "left").fillna(0)
    return out.select("feature_name", F.col("null_users").cast("bigint"),
                      F.try_divide(F.col("null_users").cast("double"), F.col("all_users")).alias("null_share"),
                      F.col("distinct_values").cast("bigint"))


def _correlation(a: str, b: str):
    """Pearson correlation over the rows with both values; NULL if one of them is constant."""
    x, y = (F.when(F.col(other).isNotNull(), F.col(c)) for c, other in ((a, b), (b, a)))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def feature_signals(features: DataFrame, target: str = "overall_booking_rate") -> DataFrame:
    """Per numeric feature: count, mean, sample std, quartiles and correlation with ``target``."""
    cols = numeric_features(features)
    long = (features.select(F.col(target).cast("double").alias("_target"),
                            *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot("_target", cols, "feature_name", "feature_value"))
    moments = long.groupBy("feature_name").agg(
        F.count("feature_value").alias("users"),
        F.avg("feature_value").alias("mean"),
        F.stddev_samp("feature_value").alias("stddev"),
        _correlation("feature_value", "_target").alias("corr_with_booking_rate"))
    quartiles = exact_quantiles(long.filter(F.col("feature_value").isNotNull()), [0.25, 0.5, 0.75])
    return (_all_features(features, cols).join(moments, "feature_name", "left").join(quartiles, "feature_name", "left")
            .select("feature_name", F.coalesce("users", F.lit(0)).alias("users"), "mean", "stddev",
                    F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"),
                    "corr_with_booking_rate"))


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def feature_correlations(features: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """Pearson correlation of every pair of ``cols`` (alphabetical pairs), one pass."""
    pairs = list(itertools.combinations(sorted(cols), 2))
    row = features.select(*[F.col(c).cast("double").alias(c) for c in cols]).agg(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.count_if(_both(a, b)).alias("users"),
                 _correlation(a, b).alias("correlation")).alias(f"{a}__{b}")
        for a, b in pairs])
    return (row.select(F.explode(F.array(*[F.col(f"{a}__{b}") for a, b in pairs])).alias("r"))
            .select("r.feature_a", "r.feature_b", "r.users", "r.correlation"))


def approx_feature_quantiles(features: DataFrame, probs: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every numeric feature from one pass of sketches."""
    cols = numeric_features(features)
    row = features.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c)
                         for c in cols])
    items = [F.struct(F.lit(c).alias("feature_name"), F.lit(p).alias("p"),
                      F.col(c)[i].alias("value"))
             for c in cols for i, p in enumerate(probs)]
    return (row.select(F.explode(F.array(*items)).alias("r"))
            .select("r.feature_name", "r.p", "r.value"))
