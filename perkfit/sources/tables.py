"""Scanning the raw tables.

Each table is read lazily and conformed to its declared schema: required
columns are selected by name and cast to their declared type, so a feed that
stores a count as BIGINT or a time with a zone still produces the expected
types.  Session feeds may carry extra columns; those pass through unchanged.
The select is a projection, so Catalyst still prunes unused columns at the
Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkfit.sources import schemas


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Select ``schema``'s columns from ``df`` with their declared types.

    Raises ``ValueError`` naming the missing columns when a required column
    is absent.  With ``keep_extra`` the remaining columns follow unchanged.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, source: str, schema: T.StructType | None = None,
               keep_extra: bool = False, fmt: str = "parquet") -> DataFrame:
    """Scan a table by catalog name or by path and conform it to ``schema``.

    A source without a slash is taken as a catalog table name (bare or
    qualified, such as ``db.sessions``); anything else is a path read in
    ``fmt``.
    """
    if "/" not in source and not source.endswith("." + fmt):
        df = spark.table(source)
    else:
        df = spark.read.format(fmt).load(source)
    return conform(df, schema, keep_extra) if schema is not None else df


@dataclass(frozen=True)
class Tables:
    """The raw inputs of one segmentation run."""

    sessions: DataFrame
    users: DataFrame
    flights: DataFrame
    hotels: DataFrame
    base: str = ""

    def campaign(self) -> DataFrame:
        """The perk e-mail test table, read on demand."""
        spark = self.sessions.sparkSession
        return read_table(spark, f"{self.base}/campaign.parquet", schemas.CAMPAIGN)


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Read sessions, users, flights and hotels stored as Parquet under ``base``."""
    base = base.rstrip("/")
    return Tables(
        sessions=read_table(spark, f"{base}/sessions.parquet", schemas.SESSIONS, keep_extra=True),
        users=read_table(spark, f"{base}/users.parquet", schemas.USERS),
        flights=read_table(spark, f"{base}/flights.parquet", schemas.FLIGHTS),
        hotels=read_table(spark, f"{base}/hotels.parquet", schemas.HOTELS),
        base=base,
    )
