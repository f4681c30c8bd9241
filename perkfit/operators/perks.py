"""Perk-fit scores and the rule-based assignment of one perk per customer.

Each perk's score is a weighted mean of percentile ranks of the features
that suit it (see ``perkfit.config.PERKS``): discount take-up for exclusive
discounts, checked bags for the free bag, cancellations for waived
cancellation fees, hotel stays and nights for the hotel meal, and
flight-hotel bundling for the free night.  A feature with a negative weight
is ranked in descending order.  A missing value (the user never had the
occasion, e.g. no flights) contributes nothing, so scores stay in [0, 1] and
a higher rank never lowers a score.

The best perk is the highest score; ties go to the perk listed first.  All
of this is column arithmetic on one row per user: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from perkfit.config import PERKS, Perk
from perkfit.operators.ranking import ranked_features

SCORE_COLUMNS = tuple(f"score_{p.key}" for p in PERKS)


def ranked_for_perks(perks: tuple[Perk, ...] = PERKS) -> tuple[str, ...]:
    """The features the perks rank, each once, in first-use order."""
    return tuple(dict.fromkeys(f for p in perks for f, _ in p.weights))


def score_column(perk: Perk) -> Column:
    total = float(sum(abs(w) for _, w in perk.weights))
    parts = []
    for feature, weight in perk.weights:
        rank = F.col(f"pctdesc_{feature}") if weight < 0 else F.col(f"pct_{feature}")
        parts.append(F.coalesce(rank, F.lit(0.0)) * abs(weight))
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return (out / total).alias(f"score_{perk.key}")


def scored_features(features: DataFrame, perks: tuple[Perk, ...] = PERKS, among: DataFrame | None = None) -> DataFrame:
    """``features`` plus ``score_<key>`` for every perk, one row per user, ranked among the users of ``among`` if given."""
    ranked = ranked_features(features, ranked_for_perks(perks), among)
    return ranked.select(*features.columns, *[score_column(p) for p in perks])


def perk_scores(features: DataFrame, perks: tuple[Perk, ...] = PERKS) -> DataFrame:
    """``user_id`` and ``score_<key>`` for every perk, one row per user."""
    return scored_features(features, perks).select("user_id", *[f"score_{p.key}" for p in perks])


def _candidates(perks: tuple[Perk, ...]) -> Column:
    # Ordered by score, then by priority (lower first), then by key.
    return F.array(*[F.struct(F.col(f"score_{p.key}").alias("score"),
                              F.lit(-p.priority).alias("neg_priority"),
                              F.lit(p.key).alias("key")) for p in perks])


def _label_columns(key: Column, perks: tuple[Perk, ...]) -> list[Column]:
    label = F.create_map(*[x for p in perks for x in (F.lit(p.key), F.lit(p.label))])
    perk = F.create_map(*[x for p in perks for x in (F.lit(p.key), F.lit(p.perk))])
    return [label[key].alias("segment_label"), perk[key].alias("assigned_perk")]


def label_segments(df: DataFrame, perks: tuple[Perk, ...] = PERKS) -> DataFrame:
    """Add ``segment_label`` and ``assigned_perk`` for the ``rule_based_segment`` key.

    The five-entry catalogue is a literal map in the expression, so labelling
    needs no join.
    """
    return df.select("*", *_label_columns(F.col("rule_based_segment"), perks))


def assign_segments(scores: DataFrame, perks: tuple[Perk, ...] = PERKS) -> DataFrame:
    """Scores plus ``rule_based_segment``, ``segment_label`` and ``assigned_perk``."""
    best = F.array_max(_candidates(perks)).getField("key")
    return label_segments(scores.withColumn("rule_based_segment", best), perks)


def segment_users(features: DataFrame, perks: tuple[Perk, ...] = PERKS, among: DataFrame | None = None) -> DataFrame:
    """``features`` plus scores and the assigned segment, label and perk: one row per user.

    Reports read this wide table directly, so attaching a segment to the
    features never needs a join.
    """
    return assign_segments(scored_features(features, perks, among), perks)


ASSIGNMENT_COLUMNS = ("user_id", *SCORE_COLUMNS, "rule_based_segment", "segment_label", "assigned_perk")


def user_perk_assignment(features: DataFrame, perks: tuple[Perk, ...] = PERKS) -> DataFrame:
    """Per user: the five scores, the assigned segment, its label and perk name."""
    return segment_users(features, perks).select(*ASSIGNMENT_COLUMNS)


def perk_margin(assignment: DataFrame, perks: tuple[Perk, ...] = PERKS) -> DataFrame:
    """Best and runner-up perk per user and the score gap between them."""
    ordered = F.sort_array(_candidates(perks), asc=False)
    return assignment.select(
        "user_id",
        ordered[0].getField("key").alias("best_segment"),
        ordered[0].getField("score").alias("best_score"),
        ordered[1].getField("key").alias("runner_up_segment"),
        ordered[1].getField("score").alias("runner_up_score"),
        (ordered[0].getField("score") - ordered[1].getField("score")).alias("margin"))


def top_candidates(scores: DataFrame, k: int = 100, perks: tuple[Perk, ...] = PERKS) -> DataFrame:
    """For each perk, the ``k`` users with the highest score (ties: lower user_id first).

    Each user contributes one row per perk; a window partitioned by perk
    keeps the top ``k``.  Spark plans this as a per-partition top-k
    (``WindowGroupLimit``) before the shuffle, so each task sends at most
    ``k`` rows per perk, however many users there are.
    """
    long = scores.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(p.key).alias("rule_based_segment"), F.col(f"score_{p.key}").alias("score"))
        for p in perks])).alias("s")).select("user_id", "s.rule_based_segment", "s.score")
    w = Window.partitionBy("rule_based_segment").orderBy(F.desc("score"), F.asc("user_id"))
    return (long.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("rule_based_segment", F.col("rank").cast("int"), "user_id", "score"))
