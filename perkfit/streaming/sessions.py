"""Session streams: active cohort, user features, daily conversion and deduplicated landing.

Sessions arrive as files; each stream reads them in order with a bounded
number of files per micro-batch and keeps its progress (source offsets and
aggregation state) in a checkpoint folder on shared storage, so a restart
resumes where it stopped.

Rows can arrive weeks late and must still count, so no watermark drops them.
The static tables are hash-partitioned by their join keys and persisted for a
run, so a micro-batch shuffles only its own rows.  Two patterns keep late rows
affordable:

* Aggregating streams (active cohort, user features) keep one state row per
  user and emit only the users a batch changed, which take the place of their
  earlier rows in a keyed table.
* Distinct-session streams (landing, daily conversion) keep no per-session
  state in executors.  The landed table itself, partitioned by day, is the
  memory: a batch drops its own repeats, then anti-joins against only the
  landed days it touches.  Rows land in ``day=D/batch_id=N`` partitions, which
  a repeated batch rewrites as a whole; the anti-join leaves out the batch's
  own earlier attempt.

Every function can be called again with the same folders: it goes on with the
files that have come since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkfit.config import DEFAULT_RULE, CohortRule
from perkfit.functions.columns import is_true
from perkfit.operators import cleaning, cohort, enrich, features
from perkfit.sources import schemas
from perkfit.sources.sinks import path_exists
from perkfit.sources.tables import Tables
from perkfit.sources.versions import KeyedTable

BATCH_BYTES = 4 << 30
COUNTS = "user_id bigint, recent_rows bigint"
DAYS = "day date, sessions bigint, booking_sessions bigint, cancellation_sessions bigint"


def read_session_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Sessions stored at ``source`` (a Parquet folder or a single Parquet file) as a stream.

    Files are taken in order, up to about ``batch_bytes`` per micro-batch.  A single
    file is streamed from its folder with a file-name filter, since a file
    stream watches folders.
    """
    reader = spark.readStream.schema(schemas.SESSIONS).option("maxBytesPerTrigger", batch_bytes)
    source = source.rstrip("/")
    files = spark.read.parquet(source).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(source.split("://")[-1]):
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _write_partition(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _run(stream: DataFrame, checkpoint: str, output_mode: str,
         handler: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# Active cohort -------------------------------------------------------------

def partitioned_dimensions(static: Tables) -> Tables:
    """Users, flights and hotels hash-partitioned by their join keys and persisted once.

    Every micro-batch joins its new sessions to these tables; with the
    static sides already partitioned (and kept, spilling to disk if needed),
    a batch shuffles only its own rows instead of re-reading and re-shuffling
    the dimensions each time.
    """
    spark = static.sessions.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Tables(static.sessions,
                  static.users.repartition(n, "user_id").persist(),
                  static.flights.repartition(n, "trip_id").persist(),
                  static.hotels.repartition(n, "trip_id").persist(),
                  static.base)


def _recent_joined(stream: DataFrame, dims: Tables, rule: CohortRule) -> DataFrame:
    joined = enrich.enrich_sessions(stream, dims.users, dims.flights, dims.hotels, hot_rows=None)
    return cohort.after_cutoff(joined, rule)


def _keep_current(stream: DataFrame, static: Tables, checkpoint: str, table: KeyedTable, rule: CohortRule,
                  aggregate: Callable[[DataFrame], DataFrame]) -> None:
    """Aggregate the enriched recent sessions by user and put every changed user into ``table``."""
    dims = partitioned_dimensions(static)
    try:
        _run(aggregate(_recent_joined(stream, dims, rule)), checkpoint, "update",
             lambda batch, number: table.upsert(number, batch))
    finally:
        for dim in (dims.users, dims.flights, dims.hotels):
            dim.unpersist()


def run_active_cohort(stream: DataFrame, static: Tables, counts_path: str, checkpoint: str,
                      rule: CohortRule = DEFAULT_RULE) -> None:
    """Count recent joined rows per user as sessions arrive."""
    def count(recent: DataFrame) -> DataFrame:
        return (recent.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("recent_rows")))

    table = KeyedTable(static.sessions.sparkSession, counts_path, "user_id", COUNTS)
    _keep_current(stream, static, checkpoint, table, rule, count)


def active_users_view(spark: SparkSession, counts_path: str, rule: CohortRule = DEFAULT_RULE) -> DataFrame:
    """Current active users; none before the first session."""
    return KeyedTable(spark, counts_path, "user_id", COUNTS).read().filter(F.col("recent_rows") > rule.more_than)


# User features --------------------------------------------------------------

def _running_aggregates(recent: DataFrame) -> DataFrame:
    return features.running_aggregates(cleaning.clean_sessions(recent))


def _aggregates_table(static: Tables, path: str) -> KeyedTable:
    schema = _running_aggregates(_recent_joined(static.sessions, static, DEFAULT_RULE)).schema
    return KeyedTable(static.sessions.sparkSession, path, "user_id", schema)


def run_user_aggregates(stream: DataFrame, static: Tables, table_path: str, checkpoint: str,
                        rule: CohortRule = DEFAULT_RULE) -> None:
    """Keep a table of per-user base measures current."""
    _keep_current(stream, static, checkpoint, _aggregates_table(static, table_path), rule, _running_aggregates)


def user_features_view(static: Tables, table_path: str, rule: CohortRule = DEFAULT_RULE) -> DataFrame:
    """The features table: current base measures of cohort users, features derived on read.

    Values that depend on the reference time (recency, tenure, age) are
    derived from the current reference time on every read, so they never go
    stale when late rows move it.
    """
    current = _aggregates_table(static, table_path).read()
    return features.features_from_aggregates(current.filter(F.col("n") > rule.more_than))


# Landing and daily conversion --------------------------------------------------

def _landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed table with its partition columns; empty before the first batch."""
    schema = T.StructType([*schemas.SESSIONS, *T.StructType.fromDDL("day date, batch_id bigint")])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def run_landing(stream: DataFrame, landed_path: str, checkpoint: str,
                on_new_rows: Callable[[DataFrame, int], None] | None = None) -> None:
    """Append each session once to a day- and batch-partitioned landing table.

    ``on_new_rows`` receives the rows that landed for the first time in the
    batch, e.g. to maintain daily counts.
    """
    columns = list(schemas.SESSIONS.fieldNames())

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.dropDuplicates(["session_id"])
                .withColumn("day", F.to_date("session_start"))).cache()
        # The days stand in the filter itself, so that only their files are read; as text, which holds any year.
        days = [row[0] for row in rows.select(F.col("day").cast("string")).distinct().collect()]
        touched = F.col("day").cast("string").isin([day for day in days if day is not None])
        if None in days:
            touched |= F.col("day").isNull()
        landed = _landed(spark, landed_path).filter(touched & (F.col("batch_id") != batch_id)).select("session_id")
        # Not cached: a write to the landed table makes Spark compute again whatever is cached from it.
        new = rows.join(landed, "session_id", "left_anti").select(*columns, "day", F.lit(batch_id).alias("batch_id"))
        # Few files for each day, and several writers for a busy one.
        _write_partition(new.hint("rebalance", "day"), landed_path, ["day", "batch_id"])
        if on_new_rows is not None:
            on_new_rows(new, batch_id)
        rows.unpersist()

    _run(stream, checkpoint, "append", handle)


def landed_sessions(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed table, one row per session, with its original columns."""
    return _landed(spark, landed_path).select(*schemas.SESSIONS.fieldNames())


def daily_counts(rows: DataFrame) -> DataFrame:
    """Per day: sessions, booking sessions and cancellation sessions of distinct sessions."""
    booked = (is_true("flight_booked") | is_true("hotel_booked")) & ~F.coalesce(F.col("cancellation"), F.lit(True))
    return (rows.groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(booked).alias("booking_sessions"),
                 F.count_if(is_true("cancellation")).alias("cancellation_sessions")))


def run_daily_conversion(stream: DataFrame, landed_path: str, daily_path: str, checkpoint: str) -> None:
    """Land sessions once and add each batch's newly landed sessions to daily counts."""
    daily = KeyedTable(stream.sparkSession, daily_path, "day", DAYS, buckets=1)
    run_landing(stream, landed_path, checkpoint, lambda new, number: daily.add(number, daily_counts(new)))


def daily_conversion_view(spark: SparkSession, daily_path: str) -> DataFrame:
    """Current daily totals and booking rate."""
    return KeyedTable(spark, daily_path, "day", DAYS, buckets=1).read().withColumn(
        "booking_rate", F.col("booking_sessions") / F.col("sessions"))
