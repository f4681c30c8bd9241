"""Percentile ranks of user features among active users.

A user's percentile rank is the average 1-based ascending position of their
value among the feature's non-NULL values (ties share the mean position),
divided by the number of non-NULL values: ``0, 0, 0, 1, 2`` rank
``0.4, 0.4, 0.4, 0.8, 1.0``.

Exact ranks never sort users in one task.  Users are counted per
(feature, value); a two-level running sum over that histogram gives
``below`` (users under the value) and ``ties``; twice the average rank
is then the integer ``2·below + ties + 1``.

Approximate ranks replace the histogram with a fixed grid of approximate
quantiles per feature, whose size does not depend on the data at all; each
value finds its place in the grid by binary search.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.config import PROFILE_FEATURES
from perkfit.operators.stats import value_histogram


def long_values(features: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """``user_id, feature_name, feature_value`` for every non-NULL feature value."""
    wide = features.select("user_id", *[F.col(c).cast("double").alias(c) for c in cols])
    return (wide.unpivot("user_id", list(cols), "feature_name", "feature_value")
            .filter(F.col("feature_value").isNotNull()))


def rank_histogram(features: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES,
                   among: DataFrame | None = None) -> DataFrame:
    """Per (feature, value): ``ties``, ``r2`` (twice the average ascending rank) and ``n``.

    ``r2_desc`` is twice the average descending rank, for features a score
    rewards when low.  The running counts come from the two-level histogram
    of :func:`perkfit.operators.stats.value_histogram`.

    With ``among``, users are ranked among the users of that table instead: a
    value found there has its rank there, and any other value one between
    those of its neighbours.
    """
    values = long_values(features, cols)
    if among is None:
        hist = value_histogram(values)
    else:
        both = long_values(among, cols).withColumn("users", F.lit(1)).union(values.withColumn("users", F.lit(0)))
        hist = value_histogram(both, users=F.col("users"))
    rank = 2 * F.col("below") + F.col("ties") + 1
    return (hist.withColumn("r2", F.least(F.greatest(rank, F.lit(2)), 2 * F.col("n")))
            .withColumn("r2_desc", 2 * (F.col("n") + 1) - F.col("r2")))


def ranked_features(features: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES,
                    among: DataFrame | None = None) -> DataFrame:
    """``features`` plus ``pct_<f>`` and ``pctdesc_<f>`` for every ranked feature.

    NULL values get NULL ranks, and so does everybody when ``among`` has no
    value of the feature.  Ranks are attached by a join on (feature, value)
    and brought back to one row per user.  Spark broadcasts the histogram when
    it is small; otherwise it splits the tasks of very common values (a zero
    rate, say), since the join is followed by a shuffle in any case.
    """
    hist = rank_histogram(features, cols, among)
    ranks = {"pct": F.try_divide(F.col("r2"), 2 * F.col("n")), "pctdesc": F.try_divide(F.col("r2_desc"), 2 * F.col("n"))}
    per_user = long_values(features, cols).join(hist, ["feature_name", "feature_value"]).groupBy("user_id").agg(
        *[F.max(F.when(F.col("feature_name") == c, rank)).alias(f"{kind}_{c}") for c in cols for kind, rank in ranks.items()])
    return features.join(per_user, "user_id", "left").select(
        *features.columns, *[f"{kind}_{c}" for c in cols for kind in ranks])


def percentile_ranks(features: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """``user_id, feature_name, feature_value, pct_rank`` for non-NULL values."""
    ranked = ranked_features(features, cols)
    return _long_ranks(ranked, cols)


def _long_ranks(ranked: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    pairs = ranked.select(
        "user_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature_name"),
                                     F.col(c).cast("double").alias("feature_value"),
                                     F.col(f"pct_{c}").alias("pct_rank")) for c in cols])).alias("r"))
    return (pairs.select("user_id", "r.feature_name", "r.feature_value", "r.pct_rank")
            .filter(F.col("feature_value").isNotNull()))


def approx_percentile_ranks(features: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES,
                            grid: int = 500, accuracy: int = 20000) -> DataFrame:
    """Percentile ranks from a grid of approximate quantiles; within 0.01 of exact.

    For each feature, ``grid`` approximate quantiles at probabilities
    ``(k + 0.5) / grid`` come from one aggregation; that sketch has a fixed
    size (features × grid numbers) and is the only thing read on the driver.
    The share of users below a value is then the share of grid quantiles
    below it (and likewise at or below), each within ``0.5 / grid`` plus the
    sketch's rank error ``1 / accuracy``.  Each value finds its place among
    the grid quantiles by binary search (MLlib's ``Bucketizer``), so a row
    costs a logarithmic number of comparisons.  Equal values get equal
    ranks, and ranks never decrease as the value grows.
    """
    probs = [(k + 0.5) / grid for k in range(grid)]
    sketch = features.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q_{c}") for c in cols],
        *[F.count(c).alias(f"n_{c}") for c in cols]).first()
    present = [c for c in cols if sketch[f"n_{c}"]]
    if not present:
        return features.sparkSession.createDataFrame(
            [], "user_id long, feature_name string, feature_value double, pct_rank double")
    splits, lookups = [], {}
    for c in present:
        distinct = sorted(set(sketch[f"q_{c}"]))
        counts = [sketch[f"q_{c}"].count(v) for v in distinct]
        cumulative = [sum(counts[:b]) for b in range(len(distinct) + 1)]
        splits.append([-math.inf, *distinct, math.inf])
        lookups[c] = (distinct, counts, cumulative)
    values = features.select("user_id", *[F.col(c).cast("double").alias(c) for c in present])
    bucketed = Bucketizer(splitsArray=splits, inputCols=list(present),
                          outputCols=[f"_b_{c}" for c in present], handleInvalid="keep").transform(values)
    rows = []
    for c in present:
        distinct, counts, cumulative = lookups[c]
        b = F.col(f"_b_{c}").cast("int")
        at_or_below = F.element_at(F.array(*[F.lit(x) for x in cumulative]), b + 1)
        # The bucket's lower split equals the value when the value is itself a grid quantile.
        lower = F.element_at(F.array(*[F.lit(x) for x in [-math.inf, *distinct]]), b + 1)
        tied = F.element_at(F.array(*[F.lit(x) for x in [0, *counts]]), b + 1)
        below = at_or_below - F.when(lower == F.col(c), tied).otherwise(F.lit(0))
        n = float(sketch[f"n_{c}"])
        est = (below + at_or_below) / F.lit(2.0 * grid) + F.lit(1 / (2 * n))
        pct = F.least(F.greatest(est, F.lit(1 / n)), F.lit(1.0))
        rows.append(F.struct(F.lit(c).alias("feature_name"), F.col(c).alias("feature_value"),
                             F.when(F.col(c).isNotNull(), pct).alias("pct_rank")))
    return (bucketed.select("user_id", F.explode(F.array(*rows)).alias("r"))
            .select("user_id", "r.feature_name", "r.feature_value", "r.pct_rank")
            .filter(F.col("feature_value").isNotNull()))
