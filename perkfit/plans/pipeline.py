"""The whole segmentation as one resumable run, plus the processed-data exports.

``run_segmentation`` writes, in order: the joined sessions, the cohort, the
cleaned sessions with their validation report, the user features, the
per-user assignment (table and CSV), and the segment summary and profile
reports (one CSV file each).  Every step reads the table the step before it
wrote, so each step's lineage starts at a committed table and a lost
executor never sends work back to the raw inputs.

Each write replaces its target wholly, and Spark commits a ``_SUCCESS``
marker only once all of a write's files are in place.  After a step, a marker
under ``_run`` records the rule and the state of the input files it was made
from.  A rerun skips the steps whose outputs are complete and up to date, and
redoes everything from the first other one; a stop in the middle, other
parameters or changed inputs therefore never leave old rows in an output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from perkfit.config import DEFAULT_RULE, CohortRule
from perkfit.operators import cleaning, cohort, enrich, features, perks, reports
from perkfit.sources.sinks import export_csv, is_complete, read_csv, row_checksum, write_table
from perkfit.sources.tables import Tables, load_tables

STEPS = ("sessions_joined", "active_cohort", "sessions_cleaned", "user_features",
         "user_perk_assignment", "segment_summary", "segment_profile")
# What each step writes; a step is done when all of its outputs are committed.
STEP_OUTPUTS = {
    "sessions_joined": ("sessions_joined",),
    "active_cohort": ("active_cohort",),
    "sessions_cleaned": ("booking_validation", "sessions_cleaned"),
    "user_features": ("user_features",),
    "user_perk_assignment": ("user_perk_assignment", "user_perk_assignment_csv"),
    "segment_summary": ("segment_summary_csv",),
    "segment_profile": ("segment_profile_csv",),
}


@dataclass
class SegmentationRun:
    """Where one run writes its outputs, and with which parameters."""

    spark: SparkSession
    tables: Tables
    out: str
    rule: CohortRule = DEFAULT_RULE

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    @cached_property
    def fingerprint(self) -> str:
        """Names the rule and the state of every input file; outputs with another fingerprint are out of date."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        state = hashlib.sha256(f"{self.rule.cutoff.isoformat()} {self.rule.more_than}".encode())
        for table in (self.tables.sessions, self.tables.users, self.tables.flights, self.tables.hotels):
            for name in sorted(table.inputFiles()):
                path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
                status = path.getFileSystem(conf).getFileStatus(path)
                state.update(f"{name} {status.getLen()} {status.getModificationTime()}".encode())
        return state.hexdigest()

    def is_done(self, step: str) -> bool:
        """Whether the step's outputs are complete and were made from these inputs with this rule."""
        marker = self.path(f"_run/{step}")
        if not all(is_complete(self.spark, path) for path in (marker, *map(self.path, STEP_OUTPUTS[step]))):
            return False
        return self.spark.read.text(marker).first()[0] == self.fingerprint

    def mark_done(self, step: str) -> None:
        self.spark.createDataFrame([(self.fingerprint,)], "value string").coalesce(1).write.mode("overwrite").text(
            self.path(f"_run/{step}"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def _steps(run: SegmentationRun) -> dict[str, Callable[[], None]]:
    t, rule = run.tables, run.rule

    def joined() -> None:
        write_table(enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels),
                    run.path("sessions_joined"))

    def cohort_table() -> None:
        write_table(cohort.active_cohort(run.table("sessions_joined"), rule), run.path("active_cohort"))

    def cleaned() -> None:
        source, report = cleaning.validated_on_the_way(run.table("active_cohort"))
        write_table(cleaning.clean_sessions(source), run.path("sessions_cleaned"))
        write_table(report(), run.path("booking_validation"))

    def feature_table() -> None:
        write_table(features.user_features(run.table("sessions_cleaned"), people=t.users), run.path("user_features"))

    def assignment() -> None:
        write_table(perks.user_perk_assignment(run.table("user_features")), run.path("user_perk_assignment"))
        export_csv(run.table("user_perk_assignment"), run.path("user_perk_assignment_csv"))

    def summary() -> None:
        export_csv(reports.segment_summary(run.table("user_perk_assignment")),
                   run.path("segment_summary_csv"), single_file=True)

    def profile() -> None:
        segmented = run.table("user_features").join(
            run.table("user_perk_assignment").select("user_id", "rule_based_segment"), "user_id")
        export_csv(reports.segment_profile(segmented), run.path("segment_profile_csv"), single_file=True)

    return dict(zip(STEPS, (joined, cohort_table, cleaned, feature_table, assignment, summary, profile)))


SUMMARY_SCHEMA = ("rule_based_segment string, segment_label string, assigned_perk string, "
                  "user_count bigint, user_share_pct double")


def run_segmentation(spark: SparkSession, base: str, out: str, rule: CohortRule = DEFAULT_RULE,
                     until: str | None = None) -> DataFrame | None:
    """Run (or resume) the segmentation from the raw tables under ``base`` into ``out``.

    ``until`` stops after the named step, leaving later steps for a later
    call.  Returns the segment summary as written, or None when the run
    stopped before writing it.
    """
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}; steps are {', '.join(STEPS)}")
    run = SegmentationRun(spark, load_tables(spark, base), out.rstrip("/"), rule)
    redo = False
    for name, step in _steps(run).items():
        if redo or not run.is_done(name):
            redo = True
            step()
            run.mark_done(name)
        if name == until:
            break
    if not run.is_done("segment_summary"):
        return None
    return read_segment_summary(spark, out)


def read_segment_summary(spark: SparkSession, out: str) -> DataFrame:
    """The exported segment summary, in its stated order."""
    return read_csv(spark, f"{out.rstrip('/')}/segment_summary_csv", SUMMARY_SCHEMA)


def export_processed(cleaned: DataFrame, user_features: DataFrame, out: str) -> DataFrame:
    """Write the cleaned sessions and the features as CSV, read both back and check the round trip.

    Each dataset is computed once: a checksum that doesn't depend on the order of rows is taken while it is written and
    compared with that of the rows read back.  Returns ``dataset, row_count, column_count``; raises ``ValueError`` when
    a dataset does not read back to exactly the rows written.
    """
    spark = cleaned.sparkSession
    rows = []
    for name, df in (("cleaned", cleaned), ("features", user_features)):
        written = Observation(name)
        path = export_csv(df.observe(written, *row_checksum(df)), f"{out.rstrip('/')}/{name}")
        back = read_csv(spark, path, df.schema)
        found = back.agg(*row_checksum(back)).first().asDict()
        if found != written.get:
            raise ValueError(f"CSV round trip of {name} changed its rows")
        rows.append((name, found["rows"], len(back.columns)))
    return spark.createDataFrame(rows, "dataset string, row_count bigint, column_count int")
