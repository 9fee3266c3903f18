"""Url rules and how they reach other urls of the same page.  All sites are made up."""

from __future__ import annotations

import pytest

from barlake.llm.joins import join_one
from barlake.llm.url_filter import ALLOW, BLOCK, RuleBook, UrlRule, judge_urls, other_urls, split_url

RULES = [UrlRule("bad.test", "/", BLOCK), UrlRule("bad.test", "/ok/", ALLOW), UrlRule("good.test", "/", ALLOW)]
PAGES = "page_id bigint, url string, html string, host string, verdict string"


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        (None, ("", "")),
        ("", ("", "")),
        ("no.scheme/x", ("", "")),
        ("http://A.É.test:80/P/q?x#y", ("a.É.test:80", "/P/q")),
        ("x://h#/p", ("h", "")),
        ("a://b/c://d/e", ("b", "/c://d/e")),
    ],
)
def test_url_parts(url, parts):
    assert split_url(url) == parts


def test_longest_rule_wins():
    book = RuleBook(RULES)
    assert book.find("a.b.bad.test", "/ok/x").verdict == ALLOW
    assert book.find("bad.test", "/okay").verdict == BLOCK
    assert book.find("notbad.test", "/") is None and book.find("bad.test", "") is None


def test_links_in_the_head_of_a_page():
    page = """<head><!-- <link rel=canonical href=/comment> --><script>'<link rel=canonical href=/script>'</script>
      <base href="/deep/"><link href='x?a=1&amp;b=2' rel="Canonical"><link rel=next href=/next>
      <meta content="5; URL='http://z.test/'" http-equiv=refresh></head><body><link rel=canonical href=/body>"""
    assert other_urls("http://a.test/c/d", page) == ["http://a.test/deep/x?a=1&b=2", "http://z.test/"]
    assert other_urls("http://a.test/", "<!--" * 50_000 + "<link" * 50_000) == []


def test_decisions_reach_aliases(spark):
    def canonical(url):
        return f'<head><link rel="canonical" href="{url}">'

    pages = [
        (1, "http://www.bad.test/1", None, "x", "x"),
        (2, "http://copy.test/2#top", canonical("http://www.bad.test/1"), None, None),
        (3, "http://copy.test/3", canonical("http://copy.test/2"), None, None),
        # Links to a blocked and to an allowed site.
        (4, "http://both.test/4", canonical("http://bad.test/x"), None, None),
        (5, "http://bad.test/ok/5", canonical("http://bad.test/5"), None, None),
        (6, "http://other.test/6", canonical("http://[broken"), None, None),
        (7, None, canonical("http://bad.test/"), None, None),
        (8, "http://copy.test/3", None, None, None),
        (None, "http://copy.test/3", "", None, None),
    ]
    redirects = [("http://both.test/4", "http://good.test/"), ("http://moved.test/", None), ("http://a.test/", "http://a.test/")]
    table = spark.createDataFrame(pages, PAGES)
    log = spark.createDataFrame(redirects, "from_url string, to_url string")
    found = judge_urls(table, RULES, log).collect()
    assert len(found) == 9 and {r.page_id: r.verdict for r in found if r.page_id != 8} == {
        1: BLOCK, 2: BLOCK, 3: BLOCK, 4: ALLOW, 5: ALLOW, 6: ALLOW, 7: ALLOW, None: BLOCK
    }
    assert {r.page_id: r.rule for r in found if r.rule} == {1: "bad.test/", 5: "bad.test/ok/"}
    assert judge_urls(table.limit(0), RULES).count() == 0


def test_common_keys_join_like_others(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["a"] * 50 + ["b", None, "c"])], "k string, i int")
    table = spark.createDataFrame([("a", 1), ("c", 2), ("d", 3)], "k string, v int")
    for how in ("inner", "left"):
        assert sorted(map(str, join_one(rows, table, "k", how).collect())) == sorted(map(str, rows.join(table, "k", how).collect()))
