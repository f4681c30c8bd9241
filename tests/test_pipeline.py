"""The resumable run, the CSV exports and the entry-level jobs against reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from perkfit.config import CohortRule
from perkfit.plans import jobs, pipeline
from perkfit.plans import reference_sql as ref
from perkfit.sources.sinks import export_csv, read_csv
from tests.compare import assert_same, data_dir


@pytest.fixture(scope="module")
def base() -> str:
    return data_dir("sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stopped_run_resumes_to_the_same_outputs(spark, base, scratch):
    whole = os.path.join(scratch, "whole")
    parts = os.path.join(scratch, "parts")
    expected = _rows(pipeline.run_segmentation(spark, base, whole))
    pipeline.run_segmentation(spark, base, parts, until="user_features")
    assert not os.path.exists(os.path.join(parts, "segment_summary_csv"))
    resumed = _rows(pipeline.run_segmentation(spark, base, parts))
    assert resumed == expected
    again = _rows(pipeline.run_segmentation(spark, base, parts))
    assert again == expected
    for table in ("sessions_joined", "active_cohort", "sessions_cleaned", "user_features", "user_perk_assignment"):
        a = spark.read.parquet(os.path.join(whole, table))
        b = spark.read.parquet(os.path.join(parts, table))
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_summary_file_is_ordered_largest_first(spark, base, scratch):
    out = os.path.join(scratch, "run")
    rows = pipeline.run_segmentation(spark, base, out).collect()
    counts = [r["user_count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    files = [f for f in os.listdir(os.path.join(out, "segment_summary_csv")) if f.endswith(".csv")]
    assert len(files) == 1


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up names with commas, quotes, spaces, accents and a line break.
    rows = [(1, " Zürich, \"old\" town ", dt.datetime(2023, 1, 2, 3, 4, 5, 123456), None, 1.0000000000000002),
            (2, "", None, True, -0.0), (3, None, dt.datetime(2023, 1, 2), False, 1e-300),
            (4, "two\nlines\\", None, None, None)]
    df = spark.createDataFrame(rows, "id long, name string, at timestamp_ntz, flag boolean, x double")
    back = read_csv(spark, export_csv(df, os.path.join(scratch, "csv")), df.schema)
    assert _rows(back) == _rows(df)


def test_processed_exports_report_both_datasets(spark, base):
    got = {r["dataset"]: (r["row_count"], r["column_count"]) for r in jobs.processed_exports(spark, base).collect()}
    assert got["cleaned"][1] == 43 and got["features"][1] == 53


SQL_CHECKED = ["sessions_joined", "cohort_retention", "assignment_stability", "active_cohort", "booking_validation", "user_features", "percentile_ranks",
               "user_perk_assignment", "segment_summary", "segment_profile", "feature_signals",
               "feature_correlations", "discount_conversion", "click_conversion", "monthly_activity",
               "route_demand", "hotel_demand", "join_key_duplicates", "orphan_keys", "cohort_sensitivity",
               "campaign_readout", "clustering_features", "top_perk_candidates"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_job_matches_reference_sql(spark, base, name):
    assert_same(getattr(jobs, name)(spark, base), base, getattr(ref, name.upper()))


def test_dirty_tables_match_reference_sql(spark):
    odd = data_dir("odd")
    for name in ("user_features", "segment_summary", "join_key_duplicates"):
        assert_same(getattr(jobs, name)(spark, odd), odd, getattr(ref, name.upper()))


def test_rerun_with_other_parameters_redoes_every_step(spark, base, scratch):
    from perkfit.config import CohortRule
    shared, fresh = os.path.join(scratch, "shared"), os.path.join(scratch, "fresh")
    pipeline.run_segmentation(spark, base, shared)
    strict = CohortRule(more_than=9)
    assert _rows(pipeline.run_segmentation(spark, base, shared, strict)) == \
        _rows(pipeline.run_segmentation(spark, base, fresh, strict))


def test_uncommitted_output_is_rewritten(spark, base, scratch):
    out = os.path.join(scratch, "run")
    expected = _rows(pipeline.run_segmentation(spark, base, out))
    # Simulate a stop during the features write: the output lost its commit marker.
    os.remove(os.path.join(out, "user_features", "_SUCCESS"))
    assert _rows(pipeline.run_segmentation(spark, base, out)) == expected
    assert os.path.exists(os.path.join(out, "user_features", "_SUCCESS"))


def test_approximate_ranks_track_exact_ranks_on_real_features(spark, base):
    exact = {(r["user_id"], r["feature_name"]): r["pct_rank"] for r in jobs.percentile_ranks(spark, base).collect()}
    approx = {(r["user_id"], r["feature_name"]): r["pct_rank"]
              for r in jobs.approx_percentile_ranks(spark, base).collect()}
    assert exact.keys() == approx.keys()
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 0.01


def test_stopped_rerun_with_another_rule_never_returns_old_results(spark, base, scratch):
    out, fresh = f"{scratch}/shared", f"{scratch}/fresh"
    strict = CohortRule(more_than=15)
    pipeline.run_segmentation(spark, base, out)
    pipeline.run_segmentation(spark, base, out, strict, until="sessions_joined")
    assert _rows(pipeline.run_segmentation(spark, base, out, strict)) == _rows(pipeline.run_segmentation(spark, base, fresh, strict))


def test_changed_inputs_are_read_again(spark, base, scratch):
    copy = f"{scratch}/tables"
    os.makedirs(copy)
    for name in ("sessions", "users", "flights", "hotels"):
        shutil.copy(f"{base}/{name}.parquet", copy)
    before = pipeline.run_segmentation(spark, copy, f"{scratch}/out").agg({"user_count": "sum"}).first()[0]
    half = spark.read.parquet(f"{base}/sessions.parquet").filter("user_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{copy}/sessions.parquet")
    after = pipeline.run_segmentation(spark, copy, f"{scratch}/out").agg({"user_count": "sum"}).first()[0]
    assert 0 < after < before


def test_a_table_job_leaves_the_earlier_result_readable(spark, base):
    first = jobs.active_cohort(spark, base)
    expected = _rows(first)
    again = jobs.active_cohort(spark, base)
    assert not set(first.inputFiles()) & set(again.inputFiles())
    assert _rows(first) == _rows(again) == expected
    third = jobs.active_cohort(spark, base)
    folder = os.path.dirname(third.inputFiles()[0]).removeprefix("file:")
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == len(third.inputFiles())
