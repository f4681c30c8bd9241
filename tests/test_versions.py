"""Tables that are replaced or changed while earlier results are still read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from perkfit.sources.versions import KeyedTable, Pointer, write_version


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_earlier_version_stays_readable(spark, scratch):
    first = write_version(spark.range(3), scratch)
    second = write_version(spark.range(5), scratch)
    assert _ids(first) == [0, 1, 2] and _ids(second) == [0, 1, 2, 3, 4]
    assert _ids(write_version(second.filter("id > 2"), scratch)) == [3, 4]


def test_a_failed_write_changes_nothing(spark, scratch):
    write_version(spark.range(3), scratch)
    before = Pointer(spark, scratch).value()
    with pytest.raises(Exception):
        write_version(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")), scratch)
    assert Pointer(spark, scratch).value() == before


def test_keyed_table_takes_each_batch_once(spark, scratch):
    table = KeyedTable(spark, scratch, "k", "k string, n bigint", buckets=3)
    assert table.read().count() == 0

    def rows(pairs):
        return spark.createDataFrame(pairs, "k string, n bigint")

    table.upsert(0, rows([("a", 1), ("b", 1), (None, 1)]))
    earlier = table.read()
    table.upsert(1, rows([("b", 2), (None, 3), ("c", 1)]))
    table.upsert(1, rows([("b", 9)]))
    assert dict(map(tuple, earlier.collect())) == {"a": 1, "b": 1, None: 1}
    assert sorted(map(tuple, table.read().collect()), key=str) == [("a", 1), ("b", 2), ("c", 1), (None, 3)]
    for batch in (2, 2, 3):
        table.add(batch, rows([("b", 5), (None, 1), ("d", 1)]))
    table.add(4, rows([]))
    assert dict(map(tuple, table.read().collect())) == {"a": 1, "b": 12, "c": 1, None: 5, "d": 2}
