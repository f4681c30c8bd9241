"""Writing tables and CSV exports, and reading exports back.

Tables are Parquet (or another file format) written with ``overwrite``, so a
rerun replaces the previous version wholly and never appends.  A write is
complete once Spark has committed its ``_SUCCESS`` marker; readers that
resume a run check for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkfit.functions.columns import row_hash

# CSV options that make an export round-trip exactly: NULL is an empty field,
# an empty string is a quoted empty field, quotes are doubled, surrounding
# spaces are kept, times keep their microseconds and quoted fields may span
# lines.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""'}
# On reading, an unquoted empty field stands for NULL and a quoted one for the
# empty string; the parser reports the former as ``nullValue``, so that value
# must differ from the empty string.
_CSV_READ = {**_CSV_COMMON, "emptyValue": "", "nullValue": "\u0000", "multiLine": "true",
             "mode": "FAILFAST"}


def write_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                buckets: tuple[int, str] | None = None) -> str:
    """Create or wholly replace a table from ``df``.

    ``target`` is a path, or a catalog table name when it has no slash.
    ``buckets`` (a number and a column) stores a catalog table by that column, so that joins and groupings on it read
    the table without a shuffle.  Returns ``target``.
    """
    if buckets and "/" in target:
        raise ValueError("only catalog tables can have buckets")
    # One file for each bucket, however many tasks the rows come from.
    writer = (df.repartition(*buckets) if buckets else df).write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:
        writer = writer.bucketBy(*buckets).sortBy(buckets[1])
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed write exists at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header row, replacing ``path``.

    ``single_file`` gathers the rows into one file.  Use it only for reports
    whose size is bounded (one row per segment, per feature, ...), never for
    per-session or per-user datasets.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_WRITE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV export back with a declared schema (a StructType or DDL string)."""
    return spark.read.schema(schema).options(**_CSV_READ).csv(path)


def row_checksum(df: DataFrame) -> list[Column]:
    """Aggregates ``rows`` and ``digest``, equal for equal rows in any order."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(row_hash(df.columns).cast("decimal(20,0)")).alias("digest")]
