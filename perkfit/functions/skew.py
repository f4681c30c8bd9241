"""Spreading hot join keys over several partitions.

A single key (one very busy account, say) can hold a large share of all
rows.  A join on that key sends all of them to one task.  Salting gives each
row of a hot key a salt in ``[0, salts)`` taken from a hash of the row, and
repeats the other side's rows of that key once per salt; the join then runs
on (key, salt), so the hot key's rows spread over ``salts`` tasks while every
pair still meets exactly once.

A key is hot when it has more than ``hot_rows`` rows.  The list of hot keys
therefore has at most ``total rows / hot_rows`` entries, which bounds what is
broadcast to attach salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is spread over several join tasks.
HOT_KEY_ROWS = 1_000_000
SALT = "_salt"


Key = str | list[str]


def _keys(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(counts: DataFrame, key: Key, rows: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``key..., _salts`` for keys with more than ``hot_rows`` rows (``counts`` has one row per key)."""
    salts = F.ceil(F.col(rows) / F.lit(hot_rows)).cast("int")
    return counts.filter(F.col(rows) > hot_rows).select(*_keys(key), salts.alias("_salts"))


def salt_rows(df: DataFrame, key: Key, hot: DataFrame, *hash_cols: str) -> DataFrame:
    """Add ``_salt``: a hash of ``hash_cols`` modulo the key's salt count, 0 for other keys."""
    tagged = df.join(F.broadcast(hot), _keys(key), "left")
    salt = F.when(F.col("_salts").isNotNull(), F.pmod(F.xxhash64(*hash_cols), F.col("_salts")))
    return tagged.withColumn(SALT, F.coalesce(salt, F.lit(0)).cast("int")).drop("_salts")


def repeat_per_salt(df: DataFrame, key: Key, hot: DataFrame) -> DataFrame:
    """Add ``_salt``, repeating each row of a hot key once per salt (0 alone for other keys)."""
    tagged = df.join(F.broadcast(hot), _keys(key), "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)
    return tagged.withColumn(SALT, F.explode(salts)).drop("_salts")


def any_hot(hot: DataFrame) -> bool:
    """Whether any key is hot; when none is, callers keep their unsalted, co-partitioned plan."""
    return hot.limit(1).count() > 0
