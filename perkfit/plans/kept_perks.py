"""Perks that customers keep: who has one is never moved, and newcomers are measured against the first cohort.

The first run stores the first cohort's features, which define the ranks, and
its assignments.  Every run then scores the active customers without a perk
and adds them.  A stop between the two loses nothing: whoever was not added is
new again in the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.operators import perks
from perkfit.plans.stages import Stages
from perkfit.sources.sinks import is_complete, write_table

_COLUMNS = ("user_id", "entered", "rule_based_segment", "assigned_perk")


def assign_newcomers(first: Stages, now: Stages, folder: str) -> DataFrame:
    """``user_id, entered, rule_based_segment, assigned_perk`` of every customer who is active now.

    ``entered`` is ``before`` for customers of the ``first`` cohort and ``after`` for others. ``folder`` keeps ranks
    and assignments between runs; ``first`` is only read by the run that creates them.
    """
    spark = now.spark
    ranks, before, after = (f"{folder}/{name}" for name in ("first_features", "first_perks", "later_perks"))
    if not is_complete(spark, ranks):
        write_table(first.features, ranks)
    first_features = spark.read.parquet(ranks)
    if not is_complete(spark, before):
        write_table(perks.segment_users(first_features).withColumn("entered", F.lit("before")).select(*_COLUMNS), before)
    if not is_complete(spark, after):
        write_table(spark.read.parquet(before).limit(0), after)
    known = spark.read.parquet(before, after)
    current = now.features_stored
    newcomers = current.join(known.select("user_id"), "user_id", "left_anti")
    scored = perks.segment_users(newcomers, among=first_features).withColumn("entered", F.lit("after"))
    scored.select(*_COLUMNS).write.mode("append").parquet(after)
    return spark.read.parquet(before, after).join(current.select("user_id"), "user_id", "left_semi").select(*_COLUMNS)
