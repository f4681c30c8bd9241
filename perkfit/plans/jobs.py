"""One function per job, each taking ``(spark, base)``.

``base`` is the folder holding the raw tables as Parquet
(``sessions.parquet``, ``users.parquet``, ``flights.parquet``,
``hotels.parquet`` and, for campaign jobs, ``campaign.parquet``).  Each job
returns a DataFrame; jobs whose purpose is to produce a table write it below
the shared working folder and return the written table.  What the run before
returned stays readable; older versions are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkfit.config import PERKS, CohortRule
from perkfit.operators import (analysis, campaign, cleaning, clustering, cohort, customers, features, intent,
                               journeys, perks, quality, ranking, reports)
from perkfit.plans import kept_perks, pipeline
from perkfit.plans.stages import Stages
from perkfit.session import job_dir
from perkfit.streaming import sessions as sessions_stream
from perkfit.sources.sinks import export_csv, read_csv, write_table
from perkfit.sources.tables import Tables, load_tables, read_table
from perkfit.sources.versions import write_version

# Alternative cohort rules compared by the sensitivity report.
SENSITIVITY_CUTOFFS = (dt.date(2022, 10, 1), dt.date(2023, 1, 4), dt.date(2023, 4, 1))
SENSITIVITY_THRESHOLDS = (3, 5, 7, 9, 11)


def _written(df: DataFrame, base: str, name: str) -> DataFrame:
    return write_version(df, f"{job_dir(df.sparkSession, name, base)}/{name}")


def sessions_joined(spark: SparkSession, base: str) -> DataFrame:
    """Every session with its user, flight and hotel attributes, written as a table."""
    return _written(Stages.load(spark, base).joined, base, "sessions_joined")


def recent_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Joined session rows strictly after the cutoff, before the activity threshold."""
    return Stages.load(spark, base).recent


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Users with more than seven recent joined rows, with their row counts."""
    return Stages.load(spark, base).active.select("user_id", "recent_rows")


def active_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Recent joined rows of active users, written as the cohort table."""
    return _written(Stages.load(spark, base).cohort, base, "active_cohort")


def reference_time(spark: SparkSession, base: str) -> DataFrame:
    """The dataset end instant: the latest session start among cohort rows."""
    return Stages.load(spark, base).reference_time


def sessions_cleaned(spark: SparkSession, base: str) -> DataFrame:
    """Cohort rows with any_booking and nights_fixed, written with its validation report."""
    rows, report = cleaning.validated_on_the_way(Stages.load(spark, base).cohort)
    cleaned = _written(cleaning.clean_sessions(rows), base, "sessions_cleaned")
    write_version(report(), f"{job_dir(spark, 'sessions_cleaned', base)}/booking_validation")
    return cleaned


def booking_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per booking-field rule: cohort rows breaking it and their share."""
    return cleaning.validate_bookings(Stages.load(spark, base).cohort)


def session_measures(spark: SparkSession, base: str) -> DataFrame:
    """Per cleaned row: trip distance, trip duration and total discount amount."""
    return cleaning.session_measures(Stages.load(spark, base).cleaned)


def active_booking_rate(spark: SparkSession, base: str) -> DataFrame:
    """How often each active customer books: sessions, completed bookings, booking rate."""
    return Stages.load(spark, base).features.select(
        "user_id", "total_sessions", "completed_any_bookings", "overall_booking_rate")


def user_features(spark: SparkSession, base: str) -> DataFrame:
    """The 52 behavioural features per active user, written as the features table."""
    return _written(Stages.load(spark, base).features, base, "user_features")


def _family(spark: SparkSession, base: str, family: str) -> DataFrame:
    return features.feature_family(Stages.load(spark, base).features, family)


def features_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Session and click engagement per active user."""
    return _family(spark, base, "engagement")


def features_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Completed bookings, cancellations and booking, attach and return rates."""
    return _family(spark, base, "conversion")


def features_recency(spark: SparkSession, base: str) -> DataFrame:
    """Recency, activity span, tenure and monthly activity rates."""
    return _family(spark, base, "recency")


def features_spend(spark: SparkSession, base: str) -> DataFrame:
    """Average fare, room price, nights and distinct airlines of completed bookings."""
    return _family(spark, base, "spend")


def features_distance(spark: SparkSession, base: str) -> DataFrame:
    """Average, longest and total flight distance from the home airport."""
    return _family(spark, base, "distance")


def features_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trip duration, destination variety, departure timing, bags, seats and rooms."""
    return _family(spark, base, "trips")


def features_discounts(spark: SparkSession, base: str) -> DataFrame:
    """How often discounts were shown and taken, and average discount amounts."""
    return _family(spark, base, "discounts")


def features_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Age at dataset end and the household and home attributes."""
    return _family(spark, base, "demographics")


def cohort_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Row and distinct-user counts from raw sessions to the active cohort."""
    stages = Stages.load(spark, base)
    steps = [(1, "sessions", stages.tables.sessions), (2, "joined", stages.joined),
             (3, "recent", stages.recent), (4, "cohort", stages.cohort)]
    parts = [df.agg(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"),
                    F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct("user_id").alias("user_count"))
             for order, name, df in steps]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("stage_order").cast("int"), "stage", "row_count", "user_count")


def feature_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per feature: users without a value, their share and distinct values."""
    return reports.feature_coverage(Stages.load(spark, base).features)


def feature_signals(spark: SparkSession, base: str) -> DataFrame:
    """Spread, quartiles and correlation with the booking rate of each numeric feature."""
    return reports.feature_signals(Stages.load(spark, base).features_stored)


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise correlation of the ten profiled features."""
    return reports.feature_correlations(Stages.load(spark, base).features)


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of every numeric feature."""
    return reports.approx_feature_quantiles(Stages.load(spark, base).features)


def percentile_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Exact percentile rank of each profiled feature per active user."""
    return ranking.percentile_ranks(Stages.load(spark, base).features_stored)


def approx_percentile_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Percentile ranks from quantile sketches, within 0.01 of exact."""
    return ranking.approx_percentile_ranks(Stages.load(spark, base).features_stored)


def perk_scores(spark: SparkSession, base: str) -> DataFrame:
    """One fit score per perk for every active user."""
    return perks.perk_scores(Stages.load(spark, base).features_stored)


def user_perk_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each user's best perk, written as a table and exported as CSV."""
    assignment = Stages.load(spark, base).assignment
    written = _written(assignment, base, "user_perk_assignment")
    export_csv(written, f"{job_dir(spark, 'user_perk_assignment', base)}/user_perk_assignment_csv")
    return written


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size and share of each segment, largest first, exported as one CSV file."""
    summary = reports.segment_summary(Stages.load(spark, base).assignment)
    path = export_csv(summary, f"{job_dir(spark, 'segment_summary', base)}/segment_summary", single_file=True)
    return read_csv(spark, path, summary.schema)


def segment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean profile of each segment over the ten profiled features, exported as one CSV file."""
    profile = reports.segment_profile(Stages.load(spark, base).segmented)
    path = export_csv(profile, f"{job_dir(spark, 'segment_profile', base)}/segment_profile", single_file=True)
    return read_csv(spark, path, profile.schema)


def segment_feature_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of every numeric feature per segment."""
    stages = Stages.load(spark, base)
    return reports.segment_feature_means(stages.segmented, features.numeric_features(stages.features))


def segment_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Size, average age and household shares per segment."""
    return reports.segment_demographics(Stages.load(spark, base).segmented)


def segment_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Segment mix per home country."""
    return reports.segment_by_country(Stages.load(spark, base).segmented)


def perk_margin(spark: SparkSession, base: str) -> DataFrame:
    """Best and runner-up perk per user and the gap between their scores."""
    return perks.perk_margin(Stages.load(spark, base).assignment)


def top_perk_candidates(spark: SparkSession, base: str) -> DataFrame:
    """For each perk, the 100 users with the highest fit score."""
    return perks.top_candidates(Stages.load(spark, base).assignment, k=100)


def discount_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Conversion with and without a discount offer, for flights and hotels, with the uplift."""
    return analysis.discount_conversion(Stages.load(spark, base).cleaned)


def click_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Booking rate per page-click band."""
    return analysis.click_conversion(Stages.load(spark, base).cleaned)


def cancellations_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Cancellations among bundled, flight-only, hotel-only and unbooked sessions."""
    return analysis.cancellations_by_type(Stages.load(spark, base).cleaned)


def booking_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of each booking type among completed bookings."""
    return analysis.booking_mix(Stages.load(spark, base).cleaned)


def approx_destination_reach(spark: SparkSession, base: str) -> DataFrame:
    """Exact trips and approximate distinct travellers per destination airport."""
    return analysis.destination_reach(Stages.load(spark, base).cleaned)


def monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Visits, active users, bookings and cancellations per calendar month."""
    return analysis.monthly_activity(load_tables(spark, base).sessions)


def route_demand(spark: SparkSession, base: str) -> DataFrame:
    """Trips, seats, average fare and cancelled trips per flight route."""
    t = load_tables(spark, base)
    return analysis.route_demand(t.flights, t.sessions)


def airline_share(spark: SparkSession, base: str) -> DataFrame:
    """Monthly market share of each airline among booked flights."""
    return analysis.airline_share(load_tables(spark, base).flights)


def hotel_demand(spark: SparkSession, base: str) -> DataFrame:
    """Stays, rooms, nights, price and cancellations per hotel."""
    t = load_tables(spark, base)
    return analysis.hotel_demand(t.hotels, t.sessions)


def join_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Join keys that occur more than once in each input table."""
    t = load_tables(spark, base)
    return quality.join_key_duplicates(t.sessions, t.users, t.flights, t.hotels)


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """References that point nowhere, per check."""
    t = load_tables(spark, base)
    return quality.orphan_keys(t.sessions, t.users, t.flights, t.hotels)


def cohort_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Cohort size for alternative cutoffs and activity thresholds."""
    rules = [CohortRule(cutoff=c, more_than=m) for c in SENSITIVITY_CUTOFFS for m in SENSITIVITY_THRESHOLDS]
    return cohort.cohort_sizes(Stages.load(spark, base).joined, rules)


def _campaign(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    stages = Stages.load(spark, base)
    return stages.tables.campaign(), stages.assignment


def campaign_readout(spark: SparkSession, base: str) -> DataFrame:
    """Open rate, sign-up rate, revenue, cost, ROI and incremental ROI per segment and arm."""
    return campaign.campaign_readout(*_campaign(spark, base))


def campaign_significance(spark: SparkSession, base: str) -> DataFrame:
    """Sign-up lift per segment with a two-proportion z-test."""
    return campaign.campaign_significance(*_campaign(spark, base))


def campaign_arm_split(spark: SparkSession, base: str) -> DataFrame:
    """Treatment and control halves within every segment, repeatable from a seed."""
    return campaign.arm_split(Stages.load(spark, base).assignment, seed=42)


def clustering_features(spark: SparkSession, base: str) -> DataFrame:
    """Median-filled, standardised matrix of the ten profiled features."""
    return Stages.load(spark, base).matrix


def kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    """K-Means clusters (k = 5, seed 42) of active users."""
    return clustering.kmeans_segments(Stages.load(spark, base).matrix, k=5, seed=42)


def dbscan_segments(spark: SparkSession, base: str) -> DataFrame:
    """Density clusters (eps 0.5, at least 5 points) of active users, with noise."""
    return clustering.dbscan_segments(Stages.load(spark, base).matrix, eps=0.5, min_points=5)


def compare_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based segments against density clusters: counts, ARI and cluster purity."""
    stages = Stages.load(spark, base)
    dense = clustering.dbscan_segments(stages.matrix)
    return clustering.compare_labelings(stages.assignment, dense, "rule_based_segment", "cluster")


def cluster_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Mean profile of each K-Means cluster over the ten profiled features."""
    stages = Stages.load(spark, base)
    return clustering.cluster_profiles(clustering.kmeans_segments(stages.matrix), stages.features_stored)


def kmeans_k_selection(spark: SparkSession, base: str) -> DataFrame:
    """Within-cluster cost and silhouette of K-Means for k from 2 to 10."""
    rows = clustering.k_selection(Stages.load(spark, base).matrix, range(2, 11))
    return spark.createDataFrame(rows, "k int, cost double, silhouette double")


def cluster_stability(spark: SparkSession, base: str) -> DataFrame:
    """Silhouette and agreement with the seed-42 run, for several k and seeds."""
    rows = clustering.kmeans_stability(Stages.load(spark, base).matrix, ks=(3, 4, 5, 6), seeds=(42, 7, 11, 23))
    return spark.createDataFrame(rows, "k int, seed int, silhouette double, ari_vs_seed_42 double")


def clustering_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based segments, K-Means and DBSCAN side by side: size, noise, silhouette, agreement."""
    stages = Stages.load(spark, base)
    matrix, rule = stages.matrix, stages.assignment
    # Each labelling as a numeric code; DBSCAN noise (-1) counts as one group.
    priority = F.create_map(*[x for p in PERKS for x in (F.lit(p.key), F.lit(p.priority))])
    labelings = {
        "rule_based": rule.select("user_id", priority[F.col("rule_based_segment")].alias("code")),
        "kmeans": clustering.kmeans_segments(matrix).select("user_id", F.col("cluster").alias("code")),
        "dbscan": clustering.dbscan_segments(matrix).select("user_id", F.col("cluster").alias("code")),
    }
    reference = labelings["rule_based"].withColumnRenamed("code", "_rule")
    rows = []
    for method, lab in labelings.items():
        lab = lab.withColumn("code", F.col("code").cast("long")).checkpoint(eager=True)
        stats = (lab.groupBy("code").count()
                 .agg(F.count(F.lit(1)).alias("groups"), F.sum("count").alias("users"),
                      F.max("count").alias("largest"),
                      F.sum(F.when(F.col("code") == -1, F.col("count")).otherwise(0)).alias("noise"))
                 .first())
        noise = stats["noise"] if method == "dbscan" else 0
        sil = clustering.silhouette(matrix.join(lab, "user_id"), "code")
        ari = clustering.ari_between(reference, lab, "_rule", "code")
        rows.append((method, stats["groups"], stats["users"], noise,
                     stats["largest"] / stats["users"] if stats["users"] else None, sil, ari))
    return spark.createDataFrame(
        rows, "method string, groups bigint, users bigint, noise_users bigint, largest_group_share double, "
              "silhouette double, ari_vs_rule_based double")


def streaming_active_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Active users kept current from the session stream; the final state after the whole table."""
    run = job_dir(spark, "streaming_active_cohort", base)
    stream = sessions_stream.read_session_stream(spark, f"{base.rstrip('/')}/sessions.parquet")
    sessions_stream.run_active_cohort(stream, load_tables(spark, base), f"{run}/counts", f"{run}/checkpoint")
    return sessions_stream.active_users_view(spark, f"{run}/counts")


def streaming_user_features(spark: SparkSession, base: str) -> DataFrame:
    """The features table maintained from the session stream by per-user upserts."""
    run = job_dir(spark, "streaming_user_features", base)
    stream = sessions_stream.read_session_stream(spark, f"{base.rstrip('/')}/sessions.parquet")
    tables = load_tables(spark, base)
    sessions_stream.run_user_aggregates(stream, tables, f"{run}/aggregates", f"{run}/checkpoint")
    return sessions_stream.user_features_view(tables, f"{run}/aggregates")


def streaming_daily_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Daily visits, bookings and cancellations of distinct sessions, kept current from the stream."""
    run = job_dir(spark, "streaming_daily_conversion", base)
    stream = sessions_stream.read_session_stream(spark, f"{base.rstrip('/')}/sessions.parquet")
    sessions_stream.run_daily_conversion(stream, f"{run}/landed", f"{run}/daily", f"{run}/checkpoint")
    return sessions_stream.daily_conversion_view(spark, f"{run}/daily")


def streaming_session_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The session stream landed once per session in an append-only table."""
    run = job_dir(spark, "streaming_session_dedup", base)
    stream = sessions_stream.read_session_stream(spark, f"{base.rstrip('/')}/sessions.parquet")
    sessions_stream.run_landing(stream, f"{run}/landed", f"{run}/checkpoint")
    return sessions_stream.landed_sessions(spark, f"{run}/landed")


def segmentation_run(spark: SparkSession, base: str) -> DataFrame:
    """The whole segmentation, writing every intermediate table; returns the segment summary."""
    return pipeline.run_segmentation(spark, base, job_dir(spark, "segmentation_run", base))


def processed_exports(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned sessions and user features exported as CSV and read back exactly."""
    stages = Stages.load(spark, base)
    return pipeline.export_processed(stages.cleaned, stages.features_stored,
                                     job_dir(spark, "processed_exports", base))


# Perk rules are checked against the future, and newcomers against the first cohort, from this instant on.
SPLIT = "2023-05-01 00:00:00"


def _split_sessions(full: Stages) -> tuple[Stages, Tables]:
    """All stages from the sessions before the split alone, and the tables with only the sessions since."""
    t = full.tables
    split = F.lit(SPLIT).cast(t.sessions.schema["session_start"].dataType)
    early, late = (Tables(t.sessions.filter(when), t.users, t.flights, t.hotels, t.base)
                   for when in (F.col("session_start") < split, F.col("session_start") >= split))
    return Stages(early, full.rule), late


def assignment_stability(spark: SparkSession, base: str) -> DataFrame:
    """Segments from sessions before May 2023 against segments from all sessions."""
    full = Stages.load(spark, base)
    early, _ = _split_sessions(full)
    pairs = (early.assignment.select("user_id", F.col("rule_based_segment").alias("early_segment"))
             .join(full.assignment.select("user_id", F.col("rule_based_segment").alias("full_segment")),
                   "user_id"))
    return pairs.groupBy("early_segment", "full_segment").agg(F.count(F.lit(1)).alias("users"))


def perk_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How each segment, assigned before May 2023, behaved from then on."""
    early, late = _split_sessions(Stages.load(spark, base))
    return analysis.perk_backtest(early.assignment, Stages(late).joined)


def new_customer_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Perks of customers who became active since May 2023, while earlier customers keep theirs."""
    full = Stages.load(spark, base)
    early, _ = _split_sessions(full)
    return kept_perks.assign_newcomers(early, full, job_dir(spark, "new_customer_assignment", base))


def booking_intent(spark: SparkSession, base: str) -> DataFrame:
    """How likely each visit since May 2023 is to end in a booking, to time discount offers."""
    return intent.booking_intent(load_tables(spark, base).sessions, since=SPLIT)


def trusted_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Copies of the raw tables with every key once, contradictory rows set aside, and how many rows went where.

    The copies are a folder of raw tables again (``clean``), which every job can read.
    """
    run = job_dir(spark, "trusted_inputs", base)
    counts = []
    for name, key in (("sessions", "session_id"), ("users", "user_id"), ("flights", "trip_id"), ("hotels", "trip_id")):
        raw = read_table(spark, f"{base.rstrip('/')}/{name}.parquet")
        kept = spark.read.schema(raw.schema).parquet(write_table(quality.one_row_per_key(raw, key), f"{run}/clean/{name}.parquet"))
        aside = spark.read.schema(raw.schema).parquet(write_table(quality.rows_set_aside(raw, kept, key), f"{run}/quarantine/{name}.parquet"))
        n_read, n_aside, n_kept = raw.count(), aside.count(), kept.count()
        counts.append((name, n_read, n_read - n_aside - n_kept, n_aside, n_kept))
    return spark.createDataFrame(
        counts, "table_name string, rows_read long, repeats_dropped long, rows_quarantined long, rows_kept long")


def visit_gap_profile(spark: SparkSession, base: str) -> DataFrame:
    """Days between consecutive visits of a customer, to tune the activity threshold."""
    return customers.visit_gaps(load_tables(spark, base).sessions)


def customer_value(spark: SparkSession, base: str) -> DataFrame:
    """Booking value of each customer after discounts and cancellations."""
    tables = load_tables(spark, base)
    return customers.customer_value(tables.sessions, tables.flights, tables.hotels)


def perk_uplift_by_perk(spark: SparkSession, base: str) -> DataFrame:
    """Lift in sign-ups and revenue of each perk offered in the e-mail test."""
    tables = load_tables(spark, base)
    return customers.perk_uplift(tables.campaign(), spark.read.parquet(f"{base.rstrip('/')}/campaign_perks.parquet"))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each first-visit-month cohort of customers that visits again N months later."""
    return analysis.cohort_retention(load_tables(spark, base).sessions)


def booking_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Visits, clicks and days that customers take to reach a booking, to credit discounts that work later."""
    return journeys.booking_journeys(load_tables(spark, base).sessions)


def shared_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with several visits under way at once, whose behaviour shouldn't decide a personal perk."""
    return journeys.shared_accounts(load_tables(spark, base).sessions)
