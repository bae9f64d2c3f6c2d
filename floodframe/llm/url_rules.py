"""Allow and block rules for urls, found in a trie.

A rule names a host and the start of a path, such as ``example.net/en/``.  It fits the host
and all its subdomains.  The trie's first levels are host labels from the last to the
first, the next ones path segments, so one walk per url meets every rule that fits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodframe.llm.common import fresh_name

#: Characters of all rules together that are sent to every task.
MOST_RULE_CHARS = 64_000_000


@dataclass(slots=True)
class _Node:
    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    #: What a rule's path holds after its last slash, and the rule's number.
    rests: dict[str, int] = field(default_factory=dict)


class RuleTrie:
    """Rules as (verdict, ``host/path``), where the longest one that fits wins.

    Length counts the characters of host and path; of equally long rules the one with
    the longer host wins.  Of two verdicts for one rule ``block`` wins.  A rule without a
    host fits every host.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.rules = sorted({rule: verdict for verdict, rule in sorted(rules)}.items())
        self._root = _Node()
        for number, (rule, _) in enumerate(self.rules):
            host, slash, path = rule.partition("/")
            node = self._root
            for label in reversed(host.lower().split(".")) if host else ():
                node = node.labels.setdefault(label, _Node())
            *segments, rest = (slash + path).split("/")
            for segment in segments:
                node = node.segments.setdefault(segment, _Node())
            node.rests[rest] = number

    def match(self, host: str, path: str) -> int:
        """The number of the winning rule, or -1."""
        parts = path.split("/")
        best, longest = -1, (-1, -1)
        node: _Node | None = self._root
        for label in [None, *reversed(host.split("."))]:
            node = node.labels.get(label) if label is not None else node
            if node is None:
                break
            at: _Node | None = node
            for after, part in enumerate(parts, 1):
                for end in range(len(part) + 1) if at.rests else ():
                    number = at.rests.get(part[:end], -1)
                    if number >= 0:
                        rule = self.rules[number][0]
                        best, longest = max((best, longest), (number, (len(rule), rule.find("/"))),
                                            key=lambda found: found[1])
                at = at.segments.get(part) if after < len(parts) else None
                if at is None:
                    break
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit("")))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the winning ``rule`` (or null) and the ``verdict``.

    Urls that no rule fits get the ``default`` verdict.  Existing columns of these names
    are replaced.
    """
    trie = RuleTrie(rules)
    if sum(len(rule) for rule, _ in trie.rules) > MOST_RULE_CHARS:
        raise ValueError("too many rules to send to every task; split them by top-level domain")
    shared = pages.sparkSession.sparkContext.broadcast(trie)

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        match, rules = shared.value.match, [*shared.value.rules, (None, default)]  # -1 is the last
        for hosts, paths in parts:
            yield pd.DataFrame([rules[match(host, path)] for host, path in zip(hosts, paths, strict=True)],
                               columns=["rule", "verdict"], dtype=object)

    host, path = url_parts(F.col("url"))
    found = fresh_name(pages, "judged")
    return pages.withColumns({"host": host, "path": path}).withColumn(found, judged("host", "path")).withColumns(
        {name: F.col(found)[name] for name in ("rule", "verdict")}).drop(found)
