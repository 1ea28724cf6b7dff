"""Allowing and blocking web pages by their addresses.

Rules name a host and the start of a path. They are kept in a tree whose upper
levels are host labels from the last to the first (com, example, www) and whose
lower levels are path segments. A url walks down the tree once, and the deepest
rule on its way decides, whether it allows or blocks.
"""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerofare.llm.stage import in_parts, widened
from aerofare.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# The tree goes to every executor; this many rules take about 1 GB there.
MAX_RULES = 2_000_000


class Rule(NamedTuple):
    """A host, which stands for its subdomains too, and what the path must begin with."""

    host: str
    path: str
    verdict: str


# Blocks one site's English pages but for its main host, and Spanish and French pages below net.
SITE_RULES = [
    Rule("com", "/", ALLOW), Rule("example.com", "/en/", BLOCK), Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK), Rule("net", "/fr/", BLOCK),
]


class _Node:
    """Children by host label or by whole path segment, and the rules by how the next segment must begin."""

    __slots__ = ("labels", "segments", "starts")

    def __init__(self):
        self.labels, self.segments, self.starts = {}, {}, {}


class RuleTree:
    """Finds the rule that decides on a url: that of the most specific host, then of the longest path."""

    def __init__(self, rules: Iterable[Rule]):
        self.root, self.longest, seen = _Node(), 0, {}
        for rule in rules:
            if seen.setdefault(rule[:2], rule.verdict) != rule.verdict:
                raise ValueError(f"both allowed and blocked: {rule.host}{rule.path}")
        if len(seen) > MAX_RULES:
            raise ValueError(f"{len(seen)} rules, at most {MAX_RULES} fit the memory of every executor")
        for (host, path), verdict in seen.items():
            node = self.root
            for label in reversed(host.split(".")) if host else ():
                node = node.labels.setdefault(label, _Node())
            *whole, rest = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.starts[rest] = (host + path, verdict)
            self.longest = max(self.longest, len(rest))

    def decide(self, host: str, path: str) -> tuple[str, str] | None:
        """(rule, verdict) for a url's host and path, or None where no rule fits."""
        hosts = [self.root]
        for label in reversed(host.split(".")) if host else ():
            node = hosts[-1].labels.get(label)
            if node is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            found = None
            for k, segment in enumerate(segments):
                if node.starts:
                    starts = (segment[:n] for n in range(min(len(segment), self.longest), -1, -1))
                    found = next((node.starts[s] for s in starts if s in node.starts), found)
                node = node.segments.get(segment) if k + 1 < len(segments) else None
                if node is None:
                    break
            if found:
                return found
        return None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's host, with A to Z lower-cased, and its path; both empty for a null url or one without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def url_verdicts(pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW) -> DataFrame:
    """Judge every row of ``pages`` by its url: page_id, host, path, rule and verdict.

    Other columns are not read. ``rule`` is the deciding rule as host and path;
    it is null where none fits, and the verdict is ``default`` then. Repeated
    rows and rows without a page_id are judged like any other.
    """
    tree = pages.sparkSession.sparkContext.broadcast(RuleTree(rules))
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    schema = widened(parts, rule="string", verdict="string")

    def judge(batches):
        decide = tree.value.decide
        for batch in in_parts(batches):
            found = [decide(*x) or (None, default)
                     for x in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([x[k] for x in found], pa.string()) for k in (0, 1))], names=schema.names)

    return parts.mapInArrow(judge, schema)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the site rules allow."""
    return url_verdicts(read_table(spark, folder, "pages"), SITE_RULES)
