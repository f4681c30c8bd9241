"""Full content for web-archive records that only say "not modified".

A crawler that revisits an unchanged page stores a ``revisit`` record with the
server's short answer.  Its content is that of the latest earlier full
response for the same address, if the validators of the two agree; the short
answer may renew some of the headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# Headers that a "not modified" answer renews in the stored response.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie", "vary")
# One address's records are searched a day at a time, so that a very busy one is spread over many tasks.
SLICE = "day"


def canonical_url(url: Column) -> Column:
    """One spelling for addresses that mean the same: without scheme, default port and fragment, host in lower
    case, query parameters sorted. NULL stays NULL; what isn't an address stays as it is."""
    host = F.lower(F.regexp_extract(url, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    host = F.regexp_replace(host, r":(80|443)$", "")
    path = F.regexp_extract(url, r"(?s)^[^:]*://[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    joined = F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), ordered)))
    return F.when(host == "", url).otherwise(joined)


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ only by case the first counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, date, outcome, response_id, headers``.

    ``records`` has ``record_id``, ``type`` (``response`` or ``revisit``), ``url``, ``date`` (a timestamp) and
    ``headers`` (a map of strings). ``outcome`` is ``resolved``; ``changed`` when an entity tag, or without one the
    modification date, is there on both sides and differs; or ``missing`` without an earlier response.
    ``response_id`` and the merged ``headers`` are NULL unless resolved. A response of the same instant is not
    earlier; of several responses at one instant the greatest id counts. Records without a url or date find nothing.
    """
    known = records.filter(F.col("type").isin("response", "revisit")).select(
        "record_id", "type", "url", "date", F.coalesce(_lower_keys(F.col("headers")), F.create_map().cast("map<string,string>")).alias("headers"),
        canonical_url(F.col("url")).alias("address"), F.date_trunc(SLICE, "date").alias("slice"))
    full = F.when(F.col("type") == "response", F.struct(F.col("record_id").alias("response_id"), F.col("headers").alias("old")))
    known = known.withColumn("full", full)
    placed = known.filter("address IS NOT NULL AND date IS NOT NULL")

    # Revisits sort before responses of the same instant.
    order = [F.col("date"), F.col("type").desc(), F.col("record_id")]
    within = placed.withColumn("near", F.last("full", ignorenulls=True).over(
        Window.partitionBy("address", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    latest = placed.groupBy("address", "slice").agg(
        F.max_by("full", F.when(F.col("full").isNotNull(), F.struct("date", "record_id"))).alias("full"))
    before = latest.select("address", "slice", F.last("full", ignorenulls=True).over(
        Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("far"))

    revisits = within.filter("type = 'revisit'").join(before, ["address", "slice"], "left").withColumn(
        "found", F.coalesce("near", "far"))
    nowhere = known.filter("type = 'revisit' AND (address IS NULL OR date IS NULL)").withColumn(
        "found", F.lit(None).cast(revisits.schema["found"].dataType))
    columns = ("record_id", "url", "date", "headers", "found")
    both = revisits.select(*columns).unionByName(nowhere.select(*columns))

    def differs(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name)) != F.try_element_at(F.col("found.old"), F.lit(name))

    outcome = (F.when(F.col("found").isNull(), "missing")
               .when(F.coalesce(differs("etag"), differs("last-modified"), F.lit(False)), "changed").otherwise("resolved"))
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter(F.col("found.old"), lambda k, _: ~F.array_contains(F.map_keys(renewed), k)), renewed)
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "url", "date", "outcome", F.when(resolved, F.col("found.response_id")).alias("response_id"),
        F.when(resolved, merged).alias("headers"))
