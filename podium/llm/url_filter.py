"""Allow and block web pages by URL, using a trie of host and path rules.

A rule names a host and the start of a path, for example ``example.org/en/1``. It fits
that host and its subdomains when the URL's path starts with the rule's path. The trie
holds host labels from the top-level domain down, then path segments, so one walk along
a URL meets every rule that fits it; the longest one decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# Which parts of the web the corpus takes.
CORPUS_RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
# The trie goes to every executor, so its rules must stay within this much text.
MAX_RULE_BYTES = 64 * 1024 * 1024


@dataclass(slots=True)
class _Node:
    below: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    # Rules that end within the next path segment, by the text it must start with.
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)
    rule: tuple[str, str] | None = None


def _stronger(old: tuple[str, str] | None, new: tuple[str, str] | None) -> tuple[str, str] | None:
    """The longer rule; of equally long ones the later found, but a block before an allow of the same text."""
    if old is None or new is None:
        return new or old
    if old[0] == new[0]:
        return old if old[1] == BLOCK else new
    return new if len(new[0]) >= len(old[0]) else old


class RuleTrie:
    """Rules by reversed host labels, then path segments."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root = _Node()
        for text, verdict in rules:
            host, slash, path = text.partition("/")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.below.setdefault(label, _Node())
            if not slash:
                node.rule = _stronger(node.rule, (text, verdict))
                continue
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, last = path.split("/")
            for segment in whole:
                node = node.below.setdefault(segment, _Node())
            node.ends[last] = _stronger(node.ends.get(last), (text, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            best = _stronger(best, node.rule)
            if node.paths and path.startswith("/"):
                best = _stronger(best, _along(node.paths, path[1:].split("/")))
        return best


def _along(node: _Node | None, segments: list[str]) -> tuple[str, str] | None:
    best = None
    for segment in segments:
        if node.ends:
            for size in range(min(len(segment), max(map(len, node.ends))) + 1):
                best = _stronger(best, node.ends.get(segment[:size]))
        node = node.below.get(segment)
        if node is None:
            break
    return best


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    A URL that no rule fits, one without ``://`` and a null one get a null rule and the
    ``default`` verdict. Rows are judged where they are, repeats included. Columns of the
    input with one of these names are replaced. Raises ``ValueError`` when the rules are
    too large to send to every executor.
    """
    rules = list(rules)
    if sum(len(text) for text, _ in rules) > MAX_RULE_BYTES:
        raise ValueError(f"the rules hold more than {MAX_RULE_BYTES} characters")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def verdicts(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        find = trie.value.find
        found = [find(h, p) or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["rule", "verdict"]
        )

    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.withColumn("rule", verdicts.asNondeterministic()("host", "path"))
    return judged.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Which stored pages may enter the corpus, by their URL alone."""
    pages = read_table(spark, root, "pages", ["page_id", "url"])
    return judge_urls(pages, CORPUS_RULES).select("page_id", "host", "path", "rule", "verdict")
