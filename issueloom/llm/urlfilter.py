"""Judge urls by a list of allowed and blocked places.

The rules form a trie: host labels from the top-level domain down, then path segments. Walking it
along a url passes every rule that fits, and the last one passed is the most specific.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: (verdict, host, path). A rule fits its host and all hosts below it.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: The verdict on a url that no rule fits.
OTHERWISE = "allow"
#: Most rules that are sent to every task.
MAX_RULES = 1_000_000


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Nested dictionaries keyed by host label, then by path segment with its closing slash.

    A rule whose path ends within a segment is kept under that segment's parent, by its beginning.
    Of rules for the same place the last one counts."""
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every task")
    trie: dict = {}
    for verdict, host, path in rules:
        node = trie
        for label in reversed(host.split(".")):
            node = node.setdefault(("host", label), {})
        *closed, rest = path.split("/")
        for segment in closed:
            node = node.setdefault(("path", segment), {})
        node.setdefault("begins", {})[rest] = (f"{host}{path}", verdict)
    return trie


def judge(trie: dict, host: str, path: str) -> tuple[str | None, str]:
    """(rule, verdict) of the longest rule that fits: most host labels first, then the longest path."""
    found: tuple[str | None, str] = (None, OTHERWISE)
    node = trie
    for label in [None, *reversed(host.split("."))]:
        node = node if label is None else node.get(("host", label))
        if node is None:
            break
        below, left = node, path
        while below is not None:
            begins = below.get("begins", {})
            for n in range(max(map(len, begins), default=-1) + 1):
                found = begins.get(left[:n], found) if n <= len(left) else found
            segment, slash, left = left.partition("/")
            below = below.get(("path", segment)) if slash else None
    return found


def judged(host: Column, path: Column, rules: Iterable[tuple[str, str, str]] = RULES) -> Column:
    """Rule and verdict for each host and path, as a struct."""
    trie = build_trie(rules)

    def judge_batch(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(trie, h, p) for h, p in zip(hosts, paths, strict=True)], columns=["rule", "verdict"])

    return F.pandas_udf(judge_batch, "rule string, verdict string")(host, path)


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower
    case; the path follows up to ``?`` or ``#``. A url that is null or has no ``://`` has an empty
    host and path, which no rule fits."""
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("judged", judged(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "judged.*"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every landed page."""
    return filter_urls(read_table(spark, tables_dir, "pages", ["page_id", "url"]))
