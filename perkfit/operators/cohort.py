"""The active cohort: recent joined sessions of customers with enough activity.

A customer is active with more than ``more_than`` joined rows strictly after
midnight of the cutoff.  Joined rows are counted as they are, so repeated
keys on any joined table lift the count (the cohort is defined on the joined
table).  Rows with a NULL ``user_id`` never enter the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.config import DEFAULT_RULE, CohortRule
from perkfit.functions import skew
from perkfit.functions.stored import StoredTables
from perkfit.operators import enrich
from perkfit.sources.tables import Tables


def after_cutoff(df: DataFrame, rule: CohortRule = DEFAULT_RULE) -> DataFrame:
    """Rows whose ``session_start`` is strictly later than midnight of the cutoff.

    The cutoff literal takes the column's own type, so the comparison stays a
    simple range predicate that Parquet scans can use for row-group skipping.
    """
    start_type = df.schema["session_start"].dataType
    return df.filter(F.col("session_start") > F.lit(rule.cutoff_text).cast(start_type))


def active_users(recent: DataFrame, rule: CohortRule = DEFAULT_RULE) -> DataFrame:
    """``user_id, recent_rows`` for users with more than ``rule.more_than`` recent rows.

    ``recent`` must already be cut at the cutoff (see :func:`after_cutoff`).
    The count is a hash aggregate with map-side partial counts, so a single
    very busy account costs one small partial row per task.
    """
    return (recent.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("recent_rows"))
            .filter(F.col("recent_rows") > rule.more_than))


def _repeated(table: DataFrame, key: str, rows: str) -> DataFrame:
    """``key, rows`` of the keys that occur more than once."""
    return (table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(rows))
            .filter(F.col(rows) > 1))


def count_active_users(tables: Tables, rule: CohortRule = DEFAULT_RULE) -> DataFrame:
    """``user_id, recent_rows, last_start`` of active users, without joining a single wide row.

    The users and counts are those that :func:`active_users` finds in the enriched sessions.
    A session is repeated once per combination of its user, flight and hotel rows, so its share of the count is the
    product of how often its keys occur.  Only keys that occur more than once change anything, and those are few: each
    recent session counts once, sessions of repeated trips add the difference, and the sums of repeated users are
    multiplied at the end.
    """
    recent = after_cutoff(tables.sessions, rule).filter(F.col("user_id").isNotNull())
    trips = (_repeated(tables.flights, "trip_id", "flights")
             .join(_repeated(tables.hotels, "trip_id", "hotels"), "trip_id", "full")
             .select("trip_id", (F.coalesce("flights", F.lit(1)) * F.coalesce("hotels", F.lit(1)) - 1).alias("rows")))
    more = recent.join(trips, "trip_id").select("user_id", "session_start", "rows")
    sums = (recent.select("user_id", "session_start", F.lit(1).cast("bigint").alias("rows")).unionByName(more)
            .groupBy("user_id").agg(F.sum("rows").alias("rows"), F.max("session_start").alias("last_start")))
    return (sums.join(_repeated(tables.users, "user_id", "copies"), "user_id", "left")
            .select("user_id", (F.col("rows") * F.coalesce("copies", F.lit(1))).alias("recent_rows"), "last_start")
            .filter(F.col("recent_rows") > rule.more_than))


def sessions_of(tables: Tables, active: DataFrame, rule: CohortRule = DEFAULT_RULE) -> DataFrame:
    """Recent sessions of ``active`` users as they came, each once."""
    return after_cutoff(tables.sessions, rule).join(active.select("user_id"), "user_id", "left_semi").select(
        *tables.sessions.columns)


def enriched_cohort(tables: Tables, active: DataFrame, rule: CohortRule = DEFAULT_RULE,
                    hot_rows: int | None = skew.HOT_KEY_ROWS) -> DataFrame:
    """The active cohort straight from the raw tables: only recent sessions of ``active`` users are enriched.

    ``active`` is the result of :func:`count_active_users`.  It is read twice, so store it first.
    """
    return enrich.enrich_sessions(sessions_of(tables, active, rule), tables.users, tables.flights, tables.hotels, hot_rows,
                                  active.select("user_id", F.col("recent_rows").alias("rows")))


def active_cohort(joined: DataFrame, rule: CohortRule = DEFAULT_RULE,
                  hot_rows: int | None = skew.HOT_KEY_ROWS) -> DataFrame:
    """Recent joined rows of active users, every row kept as often as it occurs.

    The active list has one row per user, so an inner join keeps each recent
    row once.  (An inner join, unlike a semi-join, is not pushed below the
    enrichment joins by the optimizer, which would run them twice.)  Users
    with more than ``hot_rows`` recent rows are salted so that their rows
    spread over several join tasks; the per-user counts that decide the
    cohort also give the salt counts.  The list is stored first: the rows are
    counted once for both uses, and Spark knows its size before it plans the
    join, so a short list is broadcast and the wide rows stay where they are.
    """
    recent = after_cutoff(joined, rule)
    active = StoredTables(joined.sparkSession, "active-users").store(active_users(recent, rule))
    hot = skew.hot_keys(active, "user_id", "recent_rows", hot_rows) if hot_rows is not None else None
    if hot is None or not skew.any_hot(hot):
        return recent.join(active.select("user_id"), "user_id", "inner").select(*joined.columns)
    left = skew.salt_rows(recent, "user_id", hot, "session_id")
    right = skew.repeat_per_salt(active.select("user_id"), "user_id", hot)
    return left.join(right, ["user_id", skew.SALT], "inner").select(*joined.columns)


def reference_time(cohort: DataFrame) -> DataFrame:
    """One row, ``ref_time``: the latest ``session_start`` of the cohort (NULL if empty)."""
    return cohort.agg(F.max("session_start").alias("ref_time"))


def with_reference_time(df: DataFrame, ref: DataFrame | str) -> DataFrame:
    """Attach ``ref_time`` to every row: from a one-row DataFrame (broadcast) or a literal.

    A literal is a timestamp text such as ``'2023-07-29 23:59:59'``, read as a
    time-zone-free timestamp.
    """
    if isinstance(ref, str):
        return df.withColumn("ref_time", F.lit(ref).cast("timestamp_ntz"))
    return df.crossJoin(F.broadcast(ref.select("ref_time")))


def cohort_sizes(joined: DataFrame, rules: list[CohortRule]) -> DataFrame:
    """``cutoff, more_than, users, session_rows`` of the cohort under each rule.

    One pass over the joined rows: rows are counted per user and cutoff in a
    single aggregation (each row is tagged with the cutoffs it passes), and
    the thresholds are applied to those per-user counts.
    """
    cutoffs = sorted({r.cutoff for r in rules})
    start_type = joined.schema["session_start"].dataType
    first = F.lit(CohortRule(cutoff=cutoffs[0]).cutoff_text).cast(start_type)
    tagged = joined.filter(F.col("user_id").isNotNull() & (F.col("session_start") > first))
    passed = F.array(*[F.when(F.col("session_start") > F.lit(CohortRule(cutoff=c).cutoff_text)
                                 .cast(start_type), F.lit(c)) for c in cutoffs])
    per_user = (tagged.select("user_id", F.explode(F.array_compact(passed)).alias("cutoff"))
                .groupBy("cutoff", "user_id").agg(F.count(F.lit(1)).alias("rows")))
    spark = joined.sparkSession
    grid = spark.createDataFrame([(r.cutoff, r.more_than) for r in rules],
                                 "cutoff date, more_than int")
    sized = (per_user.join(F.broadcast(grid), "cutoff")
             .filter(F.col("rows") > F.col("more_than"))
             .groupBy("cutoff", "more_than")
             .agg(F.count(F.lit(1)).alias("users"), F.sum("rows").alias("session_rows")))
    return (grid.join(sized, ["cutoff", "more_than"], "left")
            .select("cutoff", "more_than",
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("session_rows", F.lit(0)).cast("bigint").alias("session_rows")))
