"""Streams fed file by file, stopped and restarted, end equal to the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from perkfit.operators import cohort, enrich, features, cleaning
from perkfit.plans import jobs
from perkfit.sources.tables import load_tables
from perkfit.streaming import sessions as stream_jobs
from tests.builders import session_row, tables
from tests.compare import data_dir, normalised


def _split(base: str, folder: str, parts: int) -> list[str]:
    """Write the sessions table as ``parts`` files in table order; returns their paths."""
    table = pq.read_table(os.path.join(base, "sessions.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def _feed(base: str, folder: str, parts: int):
    os.makedirs(folder, exist_ok=True)
    staged = os.path.join(os.path.dirname(folder), "staged")
    os.makedirs(staged, exist_ok=True)
    files = _split(base, staged, parts)

    def release(count: int) -> None:
        for path in files[:count]:
            target = os.path.join(folder, os.path.basename(path))
            if not os.path.exists(target):
                with open(path, "rb") as src, open(target, "wb") as dst:
                    dst.write(src.read())
    return release


@pytest.fixture(scope="module")
def base() -> str:
    return data_dir("sf0.001")


def _batch_chain(spark, base):
    t = load_tables(spark, base)
    joined = enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels)
    return t, joined


def test_active_cohort_survives_restart(spark, base, scratch):
    release = _feed(base, os.path.join(scratch, "in"), 4)
    t, joined = _batch_chain(spark, base)
    log, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    release(2)
    stream_jobs.run_active_cohort(stream_jobs.read_session_stream(spark, os.path.join(scratch, "in")), t, log, ckpt)
    release(4)
    stream_jobs.run_active_cohort(stream_jobs.read_session_stream(spark, os.path.join(scratch, "in")), t, log, ckpt)
    stream_jobs.run_active_cohort(stream_jobs.read_session_stream(spark, os.path.join(scratch, "in")), t, log, ckpt)
    got = sorted(tuple(r) for r in stream_jobs.active_users_view(spark, log).collect())
    want = sorted(tuple(r) for r in cohort.active_users(cohort.after_cutoff(joined)).collect())
    assert got == want and len(got) > 0


def test_user_features_upserts_match_batch(spark, base, scratch):
    release = _feed(base, os.path.join(scratch, "in"), 3)
    t, joined = _batch_chain(spark, base)
    log, ckpt = os.path.join(scratch, "agg"), os.path.join(scratch, "ckpt")
    for count in (1, 3):
        release(count)
        stream_jobs.run_user_aggregates(stream_jobs.read_session_stream(spark, os.path.join(scratch, "in")),
                                        t, log, ckpt)
    got = {r["user_id"]: r.asDict() for r in stream_jobs.user_features_view(t, log).collect()}
    want = {r["user_id"]: r.asDict() for r in
            features.user_features(cleaning.clean_sessions(cohort.active_cohort(joined))).collect()}
    assert got == want


def test_landing_keeps_each_session_once_and_counts_days(spark, base, scratch):
    release = _feed(base, os.path.join(scratch, "in"), 3)
    landed, daily, ckpt = (os.path.join(scratch, n) for n in ("landed", "daily", "ckpt"))
    for count in (2, 3, 3):
        release(count)
        stream_jobs.run_daily_conversion(stream_jobs.read_session_stream(spark, os.path.join(scratch, "in")),
                                         landed, daily, ckpt)
    sessions = load_tables(spark, base).sessions
    got = stream_jobs.landed_sessions(spark, landed)
    assert got.count() == sessions.select("session_id").distinct().count()
    assert got.exceptAll(sessions.distinct()).count() == 0
    want = {r["day"]: r["sessions"] for r in stream_jobs.daily_counts(sessions.dropDuplicates(["session_id"]))
            .collect()}
    have = {r["day"]: r["sessions"] for r in stream_jobs.daily_conversion_view(spark, daily).collect()}
    assert have == want


@pytest.fixture()
def growing_tables(spark, base, scratch):
    """A folder of raw tables whose sessions arrive in four files."""
    folder = os.path.join(scratch, "tables")
    release = _feed(base, os.path.join(folder, "sessions.parquet"), 4)
    for name in ("users", "flights", "hotels"):
        pq.write_table(pq.read_table(os.path.join(base, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    return folder, release


def _daily(spark, folder):
    return stream_jobs.daily_counts(load_tables(spark, folder).sessions.dropDuplicates(["session_id"]))


BATCH_RESULTS = {
    "streaming_active_cohort": jobs.active_users,
    "streaming_user_features": jobs.user_features,
    "streaming_daily_conversion": _daily,
    "streaming_session_dedup": lambda spark, folder: load_tables(spark, folder).sessions.distinct(),
}


@pytest.mark.parametrize("name", BATCH_RESULTS)
def test_stream_jobs_go_on_with_new_files(spark, growing_tables, name):
    folder, release = growing_tables
    for files in (1, 4, 4):
        release(files)
        got, want = getattr(jobs, name)(spark, folder), BATCH_RESULTS[name](spark, folder)
        assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())


@pytest.mark.parametrize("name", BATCH_RESULTS)
def test_stream_jobs_without_sessions(spark, growing_tables, name):
    folder, _ = growing_tables
    empty = pq.read_table(os.path.join(folder, "staged", "part-000.parquet")).slice(0, 0)
    pq.write_table(empty, os.path.join(folder, "sessions.parquet", "part-000.parquet"))
    assert getattr(jobs, name)(spark, folder).count() == 0


def test_a_batch_reads_only_the_landed_days_it_touches(spark, scratch):
    """Sessions that come again count once, also without a start, and files of other days are left alone."""
    source, landed, daily, ckpt = (os.path.join(scratch, n) for n in ("in", "landed", "daily", "ckpt"))
    first, late = session_row("a", 1, None, "2023-02-01 10:00:00", fb=True), session_row("b", 2, None, None)
    batches = [[first, first, late], [late, session_row("c", None, None, "2023-02-02 10:00:00", cx=True)],
               [late, session_row("d", 3, None, "2023-02-02 11:00:00"), session_row("c", None, None, "2023-02-02 10:00:00", cx=True)]]
    for rows in batches:
        tables(spark, rows).sessions.coalesce(1).write.mode("append").parquet(source)
        stream_jobs.run_daily_conversion(stream_jobs.read_session_stream(spark, source), landed, daily, ckpt)
        # Made up for the test: the files of the first day can't be read from now on.
        for folder, _, names in os.walk(os.path.join(landed, "day=2023-02-01")):
            for name in names:
                with open(os.path.join(folder, name), "wb") as file:
                    file.write(b"not a table")
    got = {str(r["day"]): tuple(r)[1:] for r in stream_jobs.daily_conversion_view(spark, daily).collect()}
    assert got == {"2023-02-01": (1, 1, 0, 1.0), "2023-02-02": (2, 0, 1, 0.0), "None": (1, 0, 0, 0.0)}
