"""Address rules, link trust and revisit resolution on hand-worked rows; all addresses are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from perkfit.llm import link_trust, revisits

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]


def test_longest_rule_wins_and_links_judge_the_rest(spark):
    urls = ["http://A.Example.NET/en/x?y", "http://example.net/de", "http://b.org/fr/", "http://near.com/#t", "http://bad.com",
            "http://alone.com/", None, "no address", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([("b.org", "near.com"), ("bad.com", "example.net"), ("bad.com", None), ("x", "x")],
                                  "source string, target string")
    rows = link_trust.judge_pages(pages, RULES, links).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"),
        ("b.org", "/fr/", "org/fr/", "allow"), ("near.com", "/", None, "allow"), ("bad.com", "", None, "block"),
        ("alone.com", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("net", "", None, "allow")]


def test_trust_halves_between_two_links(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "source string, target string")
    seeds = spark.createDataFrame([("a", True)], "host string, trusted boolean")
    trust = {r.host: r.trust for r in link_trust.spread_trust(links, seeds, damping=0.5).collect()}
    assert trust == {"a": pytest.approx(1), "b": pytest.approx(0.25), "c": pytest.approx(0.25 + 0.125)}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i + 1}", f"h{i}") for i in range(40)], "source string, target string")
    seeds = spark.createDataFrame([("h0", False), ("elsewhere", True)], "host string, trusted boolean")
    found = {r.host: (r.trust, r.distrust) for r in link_trust.spread_trust(links, seeds).collect()}
    assert found.keys() == {"elsewhere", *(f"h{i}" for i in range(41))}
    assert found["h40"] == (0, pytest.approx(0.7 ** 40)) and link_trust.spread_trust(links.limit(0), seeds.limit(0)).count() == 0


def test_revisits_find_the_latest_earlier_response(spark):
    day = lambda d, h=0: datetime(2024, 5, d, h)
    rows = [("r1", "response", "http://a.com/x?b=1&a=2", day(1), {"ETag": "one", "Content-Length": "9", "Date": "old"}),
            ("r2", "response", "https://a.com/x?a=2&b=1", day(3), {"ETag": "two"}),
            ("v0", "revisit", "http://a.com/x?a=2&b=1", day(1), {}),
            ("v1", "revisit", "http://A.com:80/x?a=2&b=1#top", day(2), {"etag": "one", "date": "new", "Content-Length": "0"}),
            ("v2", "revisit", "http://a.com/x?a=2&b=1", day(3, 1), {"ETag": "one"}),
            ("v3", "revisit", None, day(9), None), ("v4", "revisit", "http://a.com/x?a=2&b=1", day(9), None)]
    records = spark.createDataFrame(rows, "record_id string, type string, url string, date timestamp, headers map<string,string>")
    found = {r.record_id: (r.outcome, r.response_id, r.headers) for r in revisits.resolve_revisits(records).collect()}
    assert found == {"v0": ("missing", None, None), "v2": ("changed", None, None), "v3": ("missing", None, None),
                     "v1": ("resolved", "r1", {"etag": "one", "content-length": "9", "date": "new"}),
                     "v4": ("resolved", "r2", {"etag": "two"})}
