"""Clustering of active users, for comparison with the rule-based segments.

The input matrix is the ten profiled features per user, each NULL replaced by
the feature's median and each column standardised to mean 0 and sample
standard deviation 1.  K-Means and DBSCAN are the distributed versions in
:mod:`perkfit.operators.kmeans` and :mod:`perkfit.operators.dbscan`.  Agreement between two labelings
is the adjusted Rand index computed from their contingency table, which has
one row per pair of labels, never per pair of users.
"""

from __future__ import annotations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkfit.config import PROFILE_FEATURES
from perkfit.functions.columns import round_half_up
from perkfit.operators import kmeans
from perkfit.operators.dbscan import dbscan
from perkfit.operators.ranking import long_values
from perkfit.operators.stats import exact_quantiles


def clustering_features(features: DataFrame, cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """``user_id`` and the median-filled, standardised ``cols``."""
    medians = exact_quantiles(long_values(features, cols), [0.5])
    med_row = medians.agg(*[F.max(F.when(F.col("feature_name") == c, F.col("q_0"))).alias(f"_m_{c}")
                            for c in cols])
    filled = features.crossJoin(F.broadcast(med_row)).select(
        "user_id", *[F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}"), F.lit(0.0)).alias(c) for c in cols])
    moments = filled.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols],
                         *[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols])
    return filled.crossJoin(F.broadcast(moments)).select("user_id", *[
        F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}"))
        .otherwise(F.lit(0.0)).alias(c) for c in cols])


def _vectors(matrix: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(matrix)


def kmeans_segments(matrix: DataFrame, k: int = 5, seed: int = 42,
                    cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """``user_id, cluster`` (0 to k-1) from K-Means on the standardised matrix."""
    clusters = kmeans.fit(matrix, list(cols), [(k, seed)])[k, seed]
    return kmeans.nearest_clusters(matrix, list(cols), {"cluster": clusters})


def dbscan_segments(matrix: DataFrame, eps: float = 0.5, min_points: int = 5,
                    cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """``user_id, cluster, is_core`` from exact DBSCAN on the standardised matrix."""
    return dbscan(matrix, "user_id", list(cols), eps, min_points)


def _pairs(n: str) -> F.Column:
    return F.col(n) * (F.col(n) - 1) / 2.0


def adjusted_rand_index(table: DataFrame, a: str, b: str) -> DataFrame:
    """One row, ``ari``, from a contingency table with columns ``a, b, users``.

    1 for identical partitions, of a single group or a single user too; NULL without users.
    """
    row_sums = table.groupBy(a).agg(F.sum("users").alias("n")).agg(F.sum(_pairs("n")).alias("sa"))
    col_sums = table.groupBy(b).agg(F.sum("users").alias("n")).agg(F.sum(_pairs("n")).alias("sb"))
    cells = table.agg(F.sum(_pairs("users")).alias("sij"), F.sum("users").alias("n"))
    sums = cells.crossJoin(row_sums).crossJoin(col_sums)
    expected = F.coalesce(F.try_divide(F.col("sa") * F.col("sb"), _pairs("n")), F.lit(0.0))
    top = F.col("sij") - expected
    bottom = (F.col("sa") + F.col("sb")) / 2.0 - expected
    return sums.select(F.when(bottom != 0, top / bottom).when(F.col("n") > 0, 1.0).alias("ari"))


def compare_labelings(left: DataFrame, right: DataFrame, a: str, b: str) -> DataFrame:
    """Contingency table of two labelings joined on user_id, with ARI and purity of each ``b`` group."""
    table = left.select("user_id", a).join(right.select("user_id", b), "user_id").groupBy(a, b).agg(
        F.count(F.lit(1)).alias("users"))
    # One window partition per group of ``b``: its few rows, one per label of ``a``.
    per_b = Window.partitionBy(b)
    with_purity = table.withColumn("purity_of_cluster", F.max("users").over(per_b) / F.sum("users").over(per_b))
    return (with_purity.crossJoin(F.broadcast(adjusted_rand_index(table, a, b)))
            .select(a, b, "users", "ari", "purity_of_cluster"))


def cluster_profiles(clusters: DataFrame, features: DataFrame,
                     cols: tuple[str, ...] = PROFILE_FEATURES) -> DataFrame:
    """Users and the mean of each profiled feature per cluster, rounded to 2 places."""
    return (clusters.join(features.select("user_id", *cols), "user_id")
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("users"), *[round_half_up(F.avg(c), 2).alias(c) for c in cols]))


def silhouette(labelled: DataFrame, label: str, cols: tuple[str, ...] = PROFILE_FEATURES) -> float | None:
    """MLlib's silhouette (squared Euclidean) of a labelling; None with fewer than two labels."""
    vec = _vectors(labelled.withColumn("_label", F.col(label).cast("double")), cols)
    if vec.select("_label").distinct().limit(2).count() < 2:
        return None
    return ClusteringEvaluator(featuresCol="features", predictionCol="_label").evaluate(vec)


def k_selection(matrix: DataFrame, ks: range = range(2, 11), seed: int = 42,
                cols: tuple[str, ...] = PROFILE_FEATURES) -> list[tuple[int, float, float | None]]:
    """(k, within-cluster cost, silhouette) for each k, all fitted in the same passes."""
    fits = kmeans.fit(matrix, list(cols), [(k, seed) for k in ks])
    labels = kmeans.nearest_clusters(matrix, list(cols), {f"k_{k}": fits[k, seed] for k in ks})
    labelled = matrix.join(labels, "user_id").checkpoint(eager=True)
    return [(k, fits[k, seed].cost, silhouette(labelled, f"k_{k}", cols)) for k in ks]


def kmeans_stability(matrix: DataFrame, ks: tuple[int, ...], seeds: tuple[int, ...],
                     cols: tuple[str, ...] = PROFILE_FEATURES) -> list[tuple[int, int, float | None, float | None]]:
    """(k, seed, silhouette, agreement with the first seed) for every k and seed, all fitted in the same passes."""
    runs = [(k, seed) for k in ks for seed in seeds]
    fits = kmeans.fit(matrix, list(cols), runs)
    labels = kmeans.nearest_clusters(matrix, list(cols), {f"k_{k}_{seed}": fits[k, seed] for k, seed in runs})
    labelled = matrix.join(labels, "user_id").checkpoint(eager=True)
    out = []
    for k, seed in runs:
        table = labelled.groupBy(F.col(f"k_{k}_{seeds[0]}").alias("a"), F.col(f"k_{k}_{seed}").alias("b")).agg(
            F.count(F.lit(1)).alias("users"))
        out.append((k, seed, silhouette(labelled, f"k_{k}_{seed}", cols), adjusted_rand_index(table, "a", "b").first()["ari"]))
    return out


def ari_between(left: DataFrame, right: DataFrame, a: str, b: str) -> float | None:
    """ARI of two labelings of the same users, as a number."""
    table = left.select("user_id", F.col(a).alias("_a")).join(
        right.select("user_id", F.col(b).alias("_b")), "user_id").groupBy("_a", "_b").agg(
        F.count(F.lit(1)).alias("users"))
    return adjusted_rand_index(table, "_a", "_b").first()["ari"]
