"""The lazy chain from raw tables to user features, shared by every job.

``Stages`` holds the DataFrames of one run.  The list of active users is stored
when a job first needs it, so that only their sessions are joined to the wide
tables.  Everything after it is one lazy plan: the cutoff filter reaches the
session scan and unused columns are pruned at every scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkfit.config import DEFAULT_RULE, CohortRule
from perkfit.functions.stored import StoredTables
from perkfit.operators import cleaning, clustering, cohort, enrich, features, perks
from perkfit.session import ensure_work_dir
from perkfit.sources.tables import Tables, load_tables


@dataclass
class Stages:
    tables: Tables
    rule: CohortRule = DEFAULT_RULE

    @classmethod
    def load(cls, spark: SparkSession, base: str, rule: CohortRule = DEFAULT_RULE) -> "Stages":
        return cls(load_tables(spark, base), rule)

    @property
    def spark(self) -> SparkSession:
        return self.tables.sessions.sparkSession

    @cached_property
    def joined(self) -> DataFrame:
        t = self.tables
        return enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels)

    @cached_property
    def recent(self) -> DataFrame:
        return cohort.after_cutoff(self.joined, self.rule)

    @cached_property
    def active(self) -> DataFrame:
        """The active users with their row counts and latest visits, stored once: a small table that saves joins later."""
        return StoredTables(self.spark, "active-users").store(cohort.count_active_users(self.tables, self.rule))

    @cached_property
    def reference_time(self) -> DataFrame:
        """The latest session start of the cohort, from the list of active users."""
        return self.active.agg(F.max("last_start").alias("ref_time"))

    @cached_property
    def cohort(self) -> DataFrame:
        """The enriched recent sessions of active users."""
        return cohort.enriched_cohort(self.tables, self.active, self.rule)

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.clean_sessions(self.cohort)

    @cached_property
    def features(self) -> DataFrame:
        flown = cohort.sessions_of(self.tables, self.active, self.rule).join(self.tables.flights, "trip_id")
        return features.user_features(self.cleaned, self.reference_time, self.tables.users, flown)

    @cached_property
    def features_stored(self) -> DataFrame:
        """The features, checkpointed once in the shared working folder.

        Every later step (histograms, ranks, scores, reports) reads the
        features more than once; reading a checkpoint avoids recomputing the
        whole chain from raw sessions each time, and cuts the lineage so a
        lost executor does not send a job back to the raw tables.
        """
        ensure_work_dir(self.spark)
        return self.features.checkpoint(eager=True)

    @cached_property
    def segmented(self) -> DataFrame:
        """Features plus perk scores and the assigned segment, one row per user."""
        return perks.segment_users(self.features_stored)

    @cached_property
    def assignment(self) -> DataFrame:
        return self.segmented.select(*perks.ASSIGNMENT_COLUMNS)

    @cached_property
    def matrix(self) -> DataFrame:
        """Median-filled, standardised profiled features, checkpointed for repeated fits."""
        return clustering.clustering_features(self.features_stored).checkpoint(eager=True)
