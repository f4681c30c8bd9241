"""Intermediate tables in the shared working folder.

Writing a table and reading it back cuts the lineage: a lost executor costs
the tasks it was running, not the steps before.  Iterative jobs keep only
their latest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkfit.session import new_run_dir


class StoredTables:
    """Tables of one run, in a new folder below the shared working folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._count = 0
        self._round: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        return self._written(df)[0]

    def next_round(self, df: DataFrame) -> DataFrame:
        """Store the next state of an iteration and remove the state before it."""
        table, path = self._written(df)
        if self._round:
            self._remove(self._round)
        self._round = path
        return table

    def _written(self, df: DataFrame) -> tuple[DataFrame, str]:
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def _remove(self, own_path: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own_path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
