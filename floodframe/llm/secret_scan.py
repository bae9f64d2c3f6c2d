"""Secrets in texts, found once per content and rule version.

Every text is addressed by the SHA-256 of its content.  A ledger remembers which contents
each version of each rule has seen, and what it found.  A scan reads only the pairs that
the ledger lacks, adds them, and joins the findings back to every place of a content.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Names this definition; another pattern or limit is another version."""
        said = f"{self.kind}\n{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}-{hashlib.sha256(said.encode()).hexdigest()[:12]}"


ASSIGNMENT = Rule(
    "assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX_KEY = Rule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY, PRIVATE_KEY)

_LEDGER = "blob string, versions array<string>, found array<struct<version:string,start:long,stop:long>>"


def address(text: Column | str = "text") -> Column:
    """The content address of a text; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _matches(rule: Rule) -> Column:
    """All matches in turn: the characters since the last one, its own, and whether it counts."""
    gaps = F.split("text", rule.pattern, -1)
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    listed = F.transform(
        F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), judged.alias("judged")),
        lambda match, at: F.struct(
            F.lit(rule.version).alias("version"), at.alias("at"), F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("size"), (F.length(match["judged"]) >= rule.least).alias("counts")))
    return F.when(F.array_contains("due", rule.version) & F.col("text").rlike(rule.pattern), listed)


def scan_new(texts: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for contents of ``texts`` (text) that a rule version has not seen.

    Positions count characters from 0; ``stop`` is exclusive.  Matches of a rule are the
    leftmost ones that do not overlap.
    """
    versions = F.array(*(F.lit(rule.version) for rule in rules))
    blobs = texts.select(address().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).groupBy(
        "blob").agg(F.any_value("text").alias("text"))
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("versions")).alias("seen"))
    unseen = F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>")))
    due = blobs.join(seen, "blob", "left").select("blob", "text", unseen.alias("due")).where(F.size("due") > 0)
    none = F.array().cast("array<struct<version:string,at:int,gap:int,size:int,counts:boolean>>")
    matches = due.select("blob", "due", F.explode_outer(
        F.concat(*(F.coalesce(_matches(rule), none) for rule in rules))).alias("match")).select(
        "blob", "due", "match.*")
    so_far = Window.partitionBy("blob", "version").orderBy("at")
    stop = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return matches.withColumn("stop", stop).groupBy("blob").agg(
        F.any_value("due").alias("versions"),
        F.collect_list(F.when(F.col("counts"), F.struct(
            "version", (F.col("stop") - F.col("size")).alias("start"), "stop"))).alias("found"))


class SecretLedger:
    """The findings of all scans so far, as a table in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(path)  # starts empty

    def table(self) -> DataFrame:
        return self._spark.read.schema(_LEDGER).parquet(self._path)

    def findings(self, places: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Scan what is new in ``places`` (any columns and ``text``) and report every place.

        Returns the other columns of ``places``, ``blob`` and ``spans``: kind, start and stop of
        each secret, by start, then by the order of ``rules``.  Places without secrets,
        null texts included, have empty ``spans``.
        """
        scan_new(places, self.table(), rules).write.mode("append").parquet(self._path)
        order = F.create_map(*(part for at, rule in enumerate(rules) for part in (F.lit(rule.version), F.lit(at))))
        names = F.array(*(F.lit(rule.kind) for rule in rules))
        spans = self.table().where(F.size("found") > 0).select("blob", F.explode("found").alias("match")).select(
            "blob", F.struct(F.col("match.start").alias("start"), order[F.col("match.version")].alias("rule"),
                             F.col("match.stop").alias("stop")).alias("span")).where("span.rule is not null")
        per_blob = spans.groupBy("blob").agg(F.transform(
            F.sort_array(F.collect_set("span")),
            lambda span: F.struct(F.get(names, span["rule"]).alias("kind"), span["start"].alias("start"),
                                  span["stop"].alias("stop"))).alias("spans"))
        kept = [name for name in places.columns if name not in ("text", "blob", "spans")]
        return places.select(*kept, address().alias("blob")).join(per_blob, "blob", "left").select(
            *kept, "blob", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:bigint,stop:bigint>>"))
            .alias("spans"))


def joined_spans(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:stop``."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["stop"].cast("string"))), ",")
