"""Tables that stay readable while they are replaced.

A table has two places for its files and a pointer that names the current
one.  A write fills the other place and switches the pointer at the end, so a
stop in the middle leaves the version before, and a result that was read
before a rerun can still be read after it.  Two versions are the most that is
kept, however often a table is written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkfit.sources.sinks import is_complete


class Pointer:
    """A small value in ``folder`` that changes as a whole; its last two states take turns in two files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _states(self) -> list[tuple[int, dict]]:
        paths = [f"{self.folder}/pointer-{turn}" for turn in (0, 1)]
        written = [path for path in paths if is_complete(self.spark, path)]
        texts = self.spark.read.text(written).collect() if written else []
        return sorted((state["number"], state["value"]) for state in (json.loads(row[0]) for row in texts))

    def value(self) -> dict | None:
        """What the last complete :meth:`switch` set."""
        states = self._states()
        return states[-1][1] if states else None

    def switch(self, value: dict) -> None:
        states = self._states()
        number = states[-1][0] + 1 if states else 0
        text = json.dumps({"number": number, "value": value})
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.folder}/pointer-{number % 2}")


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the current version of the table in ``folder`` and return the written table."""
    pointer = Pointer(df.sparkSession, folder)
    place = 1 - (pointer.value() or {"place": 1})["place"]
    df.write.mode("overwrite").parquet(f"{pointer.folder}/version-{place}")
    pointer.switch({"place": place})
    return df.sparkSession.read.schema(df.schema).parquet(f"{pointer.folder}/version-{place}")


class KeyedTable:
    """One row for each ``key``, kept current by numbered batches of changes.

    Rows are dealt to buckets by a hash of their key, and a batch rewrites only the buckets that it changes.  A batch
    that was committed before changes nothing, so a stream may repeat its last one.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, schema: T.StructType | str, buckets: int = 32):
        self.spark, self.key, self.buckets = spark, key, buckets
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.pointer = Pointer(spark, folder)
        self.rows = f"{self.pointer.folder}/rows"

    def _places(self) -> tuple[int, dict[int, int]]:
        value = self.pointer.value() or {"batch": -1, "places": {}}
        return value["batch"], {int(bucket): place for bucket, place in value["places"].items()}

    def _read(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.rows}/place={place}/bucket={bucket}" for bucket, place in sorted(places.items())])

    def read(self) -> DataFrame:
        """The table after the last complete batch. It stays readable until its buckets have changed twice."""
        return self._read(self._places()[1])

    def upsert(self, batch: int, changed: DataFrame) -> None:
        """Put the rows of ``changed`` in place of those with the same key; each key may occur once."""
        self._commit(batch, changed, lambda old, new: old.join(
            new.select(F.col(self.key).alias("_new")), F.col(self.key).eqNullSafe(F.col("_new")), "left_anti").unionByName(new))

    def add(self, batch: int, counts: DataFrame) -> None:
        """Add the other columns of ``counts``, all numbers, to those of the rows with the same key."""
        numbers = [c for c in self.schema.names if c != self.key]
        self._commit(batch, counts, lambda old, new: old.unionByName(new).groupBy(self.key).agg(
            *[F.sum(c).alias(c) for c in numbers]))

    def _commit(self, batch: int, rows: DataFrame, combine) -> None:
        last, places = self._places()
        if batch <= last:
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows = rows.select(*self.schema.names).persist()
        try:
            touched = [row[0] for row in rows.select(bucket).distinct().collect()]  # no more than there are buckets
            if not touched:
                return
            turned = {b: 1 - places.get(b, 1) for b in touched}
            turn = F.create_map(*[F.lit(x) for item in turned.items() for x in item])
            merged = combine(self._read({b: places[b] for b in touched if b in places}), rows)
            (merged.select(*self.schema.names, bucket.alias("bucket")).withColumn("place", turn[F.col("bucket")])
             .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("place", "bucket").parquet(self.rows))
            self.pointer.switch({"batch": batch, "places": places | turned})
        finally:
            rows.unpersist()
