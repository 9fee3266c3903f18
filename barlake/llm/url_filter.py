"""Blocks web pages by url rules, and the other urls under which a blocked page is found.

A page often has many urls: redirects lead to it, and copies name it as their canonical
url.  All urls connected by such links are aliases.  A rule decides on the urls that it
fits; its decision then reaches the aliases that no rule fits.  Where both decisions
reach an alias, allow wins, so one careless redirect can't block a site that is allowed.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.joins import join_one
from barlake.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
URL_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)

# What the head of a page consists of, as far as links go: comments and scripts to skip, tags to
# read, and the body, where it ends.  Each alternative runs on to the end where it is not closed.
HEAD_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|title)\b.*?(?:</\1|\Z)|<(link|meta|base)\b([^<>]*)|<(body)\b", re.I | re.S
)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
REFRESH = re.compile(r"""\s*[\d.]+\s*[;,]\s*url\s*=\s*["']?([^"']+)""", re.I)


class UrlRule(NamedTuple):
    """Decides on ``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-case host and path; both are empty for null and where ``://`` is missing."""
    found = URL_PARTS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class RuleBook:
    """Finds the longest rule that fits a url, by one lookup for each part of its host."""

    def __init__(self, rules: Iterable[UrlRule]):
        self.by_host: dict[str, list[UrlRule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host, []).append(rule)

    def find(self, host: str, path: str) -> UrlRule | None:
        fitting = []
        while host:
            fitting += [r for r in self.by_host.get(host, ()) if path.startswith(r.path)]
            host = host.partition(".")[2]
        return max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict == ALLOW), default=None)


def apply_rules(urls: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """``urls`` (``url`` and any other columns) with ``host``, ``path``, ``rule`` and ``ruled``.

    ``rule`` is the text of the longest rule that fits and ``ruled`` its verdict; both are
    null where none does.
    """
    rules = list(rules)
    added = ("host", "path", "rule", "ruled")

    def judge(batches):
        book = RuleBook(rules)
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [book.find(*part) for part in parts]
            columns = [
                [host for host, _ in parts],
                [path for _, path in parts],
                [r and r.host + r.path for r in found],
                [r and r.verdict for r in found],
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.string()) for c in columns)], [*batch.schema.names, *added]
            )

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema] + [f"{c} string" for c in added])
    return urls.mapInArrow(judge, schema)


def other_urls(url: str, page: str) -> list[str]:
    """Urls that the head of a page names as its own: the canonical one, and where it redirects to."""
    found, base = [], url
    for part in HEAD_PART.finditer(page):
        if part[4]:
            break
        values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(part[3] or "")}
        tag = (part[2] or "").lower()
        if tag == "base" and "href" in values:
            base = urljoin(url, values["href"])
        elif tag == "link" and "canonical" in values.get("rel", "").lower().split():
            found.append((base, values.get("href", "")))
        elif tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            found += [(base, m[1]) for m in [REFRESH.match(values.get("content", ""))] if m]
    return [urljoin(base, target.strip()) for base, target in found if target.strip()]


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each page's ``url`` to the urls that its ``html`` names as its own."""

    def read(batches):
        for batch in batches:
            links: list[tuple[str, str]] = []
            for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
                try:
                    links += [(url, other) for other in other_urls(url, page)]
                except ValueError:
                    # The page names something that is no url, such as an unfinished IPv6 address.
                    continue
            sides = [pa.array([link[i] for link in links], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(sides, ["a", "b"])

    named = F.col("html").rlike("(?i)canonical|refresh")
    return pages.where("url IS NOT NULL").where(named).select("url", "html").mapInArrow(read, "a string, b string")


def same_page(url: Column) -> Column:
    """The url without its fragment, which only names a place within the page."""
    return F.substring_index(url, "#", 1)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest rule that fits a url decides.  Without one, the url is blocked if an alias
    is blocked by a rule and none is allowed by one; else it is allowed.  Aliases are
    connected by ``redirects`` (``from_url``, ``to_url``) and by the canonical urls and
    refreshes in each page's ``html``.  ``rules`` go to every task, so they may be many
    thousands but not grow with the pages.  Pages without a url are allowed, repeated rows
    are judged each time, and an empty table gives no rows.
    """
    rules = list(rules)
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    aliases = connected_components(links.select(same_page(F.col("a")).alias("a"), same_page(F.col("b")).alias("b")))
    aliases = cut_lineage(apply_rules(aliases.select(F.col("id").alias("url"), "component"), rules), "aliases")
    blocked = aliases.groupBy("component").agg(
        F.bool_or(F.col("ruled") == BLOCK).alias("blocked"), F.bool_or(F.col("ruled") == ALLOW).alias("allowed")
    )
    blocked = blocked.where("blocked AND NOT coalesce(allowed, false)").select("component", F.lit(True).alias("reached"))
    reached = join_one(aliases.where("ruled IS NULL"), blocked, "component").select(F.col("url").alias("same"), "reached")
    judged = apply_rules(pages.select("page_id", "url"), rules).withColumn("same", same_page(F.col("url")))
    verdict = F.coalesce("ruled", F.when(F.col("reached"), BLOCK), F.lit(ALLOW))
    return join_one(judged, reached, "same", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
