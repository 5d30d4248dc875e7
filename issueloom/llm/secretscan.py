"""Find passwords, keys and tokens in every version of every text, and scan nothing twice.

Each text is named by its digest, a blob. A ledger, which is a Parquet table that only grows, says for
every blob which rules have read it, in which version, and what they found. A scan reads only the
blobs that some rule version hasn't seen, adds what it finds to the ledger, and joins the findings
back to all places where a blob occurs. Another version of a rule is another rule to the ledger.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved, shared_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count from left to right without overlap; then those go whose group
    ``measured`` is shorter than ``shortest``."""

    kind: str
    pattern: str
    shortest: int = 1
    measured: int = 0
    any_case: bool = False
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, measured=2, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]+", 24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]+:([^\s/:@]+)@", 6, measured=1),
)

#: Blobs that fill more than this part of all rows are joined by a broadcast, so there are no more of them.
FREQUENT = 1024
FINDINGS = "array<struct<start:long,end:long,kind:string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict[str, int | str]]:
    """Where ``text`` holds secrets, in characters, by rule."""
    return [{"start": x.start(), "end": x.end(), "kind": rule.kind} for rule in rules
            for x in rule.compiled().finditer(text) if x.end(rule.measured) - x.start(rule.measured) >= rule.shortest]


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, findings) for every row of ``versions`` (path, text), after reading those texts that
    the table in the folder ``ledger`` doesn't know yet. The folder is made if it is missing.

    Findings are ordered by start, then as ``rules`` are. A null text counts as empty. The same text has
    the same findings everywhere; paths may be null or repeated, and other columns are ignored. A scan that
    is stopped adds nothing or all it found, and repeated entries of the ledger do no harm."""
    spark = versions.sparkSession
    by_name = {rule.name: rule for rule in rules}
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    places = saved(texts.select("path", "blob"))
    blobs = saved(places.groupBy("blob").agg(F.min("path").alias("path"), F.count("*").alias("copies")))

    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    unseen = (blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(F.array(*map(F.lit, by_name)), F.coalesce("seen", F.array().cast("array<string>"))))
              .where(F.size("rules") > 0).select(F.col("path").alias("_path"), F.col("blob").alias("_blob"), "rules"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [find_secrets(text.as_py(), tuple(by_name[x] for x in names.as_py()))
                     for text, names in zip(batch["text"], batch["rules"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["blob"], batch["rules"], pa.array(found, kind)], ["blob", "rules", "findings"])

    # one place of every blob is read; rows with the same path and text are the same place
    one_place = (F.col("blob") == F.col("_blob")) & F.col("path").eqNullSafe(F.col("_path"))
    texts.join(unseen, one_place).select("blob", "rules", "text").mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger)

    order = F.array(*[F.lit(rule.kind) for rule in rules])
    finding = F.struct("x.start", F.array_position(order, F.col("x.kind")).alias("rank"), "x.end", "x.kind")
    current = F.arrays_overlap("rules", F.array(*map(F.lit, by_name)))
    found = (spark.read.schema(LEDGER).parquet(ledger).where(current & (F.size("findings") > 0))
             .select("blob", "rules", F.explode("findings").alias("x"))
             .where(F.exists("rules", lambda name: name.isin(*by_name) & (F.substring_index(name, "/", 1) == F.col("x.kind"))))
             .groupBy("blob").agg(F.sort_array(F.collect_set(finding)).alias("found"))
             .select("blob", F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))).alias("findings")))
    total = blobs.agg(F.sum("copies").alias("total"))
    frequent = saved(blobs.join(F.broadcast(total), F.col("copies") * FREQUENT > F.col("total")).select("blob").join(found, "blob", "left"))
    joined = places.join(F.broadcast(frequent), "blob").unionByName(
        places.join(F.broadcast(frequent.select("blob")), "blob", "left_anti").join(found, "blob", "left"))
    return joined.select("path", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def _spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of_kinds(findings: Column, kinds: list[str]) -> Column:
    return F.filter(findings, lambda x: x["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """The secrets in all landed documents: how many of each common kind, and where all of them are.

    ``ledger`` is the folder that remembers what earlier scans have read; without one, all is read."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"]).withColumnRenamed("doc_id", "path")
    found = scan_versions(documents, ledger or f"{shared_folder(spark)}/secrets-{uuid.uuid4().hex}")
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(_of_kinds(F.col("findings"), [kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(F.col("path").alias("doc_id"), *counts,
                        F.sha2(_spans(_of_kinds(F.col("findings"), kinds)), 256).alias("base_sha256"),
                        _spans(F.col("findings")).alias("spans"))
