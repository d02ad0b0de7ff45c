"""URL allow and block lists: one trie over reversed host labels and path segments.

Rules are (host, path prefix, verdict). A rule fits its host and every subdomain, if the
URL's path starts with the rule's. The trie's upper part follows the host's labels from the
right (org, example, www), its lower part the path's segments; a last segment may be partial
("/en/1" fits "/en/12"). Of all rules that fit, the longest wins (host and path together;
between equals the longer host), whether it allows or blocks. The rule list comes from the
caller's memory, so the broadcast trie is no larger than what the caller already holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import ascii_lower
from ownerlens.session import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]
DEFAULT_VERDICT = "allow"


class _Labels:
    """A host so far: what follows by label, and the paths of the rules that end here."""

    def __init__(self) -> None:
        self.next: dict[str, _Labels] = {}
        self.paths: _Segments | None = None


class _Segments:
    """A path so far: what follows by whole segment, and the rules by their last segment,
    which may be partial or empty."""

    def __init__(self) -> None:
        self.next: dict[str, _Segments] = {}
        self.rules: dict[str, Rule] = {}


class UrlTrie:
    def __init__(self, rules: Iterable[Rule]):
        self.root = _Labels()
        for rule in rules:
            host = self.root
            for label in reversed(rule.host.split(".")):
                host = host.next.setdefault(label, _Labels())
            host.paths = at = host.paths or _Segments()
            *whole, last = rule.path.split("/")
            for segment in whole:
                at = at.next.setdefault(segment, _Segments())
            at.rules[last] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, or None."""
        fits = []
        segments, node = path.split("/"), self.root
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            at = node.paths
            for segment in segments:
                if at is None:
                    break
                if at.rules:
                    fits += [at.rules[segment[:n]] for n in range(len(segment) + 1)
                             if segment[:n] in at.rules]
                at = at.next.get(segment)
        return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = RULES, url: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` (host and path of the rule that won, else
    null) and ``verdict`` (its verdict, else ``default``).

    A null URL or one without "://" has an empty host and path and no rule. Rows are judged
    where they are read. Input columns named like the four are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in parts:
            found = [find(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                                "verdict": [r.verdict if r else default for r in found]})

    rest = F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1)
    rest = F.coalesce(rest, F.lit(""))
    added = {
        "host": ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)),
        "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1),
    }
    keep = [F.col("row")[c].alias(c) for c in pages.columns
            if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in added.items()])
    return (parts.withColumn("judged", judged("host", "path"))
            .select(*keep, "host", "path", "judged.rule", "judged.verdict"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")
