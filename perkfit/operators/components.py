"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest neighbour ("large star"), then its smaller
neighbours and itself ("small star").  Each keeps the components intact and
never adds edges, and the number of rounds grows with the logarithm of a
component's size, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables


def _star(pairs: DataFrame) -> DataFrame:
    """Link every ``v`` of a node ``u`` to the smallest of ``u`` and its neighbours in ``pairs``.

    The smallest neighbour is found by a partial aggregation, so a node with very many neighbours
    meets them in no single task; the join back is one that adaptive execution can split.
    """
    smallest = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("m"))
    return pairs.join(smallest, "u").select("u", "v", "m")


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``, of one orderable type).

    ``component`` is the smallest node that can be reached. Repeated edges and loops are allowed;
    edges with a NULL end are ignored, and no edges give no rows.
    """
    tables = StoredTables(edges.sparkSession, job)
    known = edges.select("a", "b").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    current = tables.next_round(known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = current.union(current.select(F.col("v"), F.col("u")))
        large = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            current.filter("u = v")).distinct()
        small = _star(large)
        linked = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m")))
        current = tables.next_round(linked.distinct())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
