"""Find credentials in every version of every document, scanning each content only once.

A ledger table holds the findings of each content (a blob, named by its
SHA-256) under each version of the rules.  A run scans only the blobs that the
ledger lacks under the present rules, adds their findings, and joins all
findings back to the rows that have the content.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.tables import work_dir


@dataclass(frozen=True)
class SecretRule:
    """A match counts if its ``group`` has ``least`` characters; matches of one rule don't overlap."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds that are always reported, in the order in which spans of equal start are listed.
BASE_RULES = (
    SecretRule("assign", ASSIGNED, 2, 12),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
KEY = "[A-Z ]{0,20}PRIVATE KEY-----"
#: Formats of well-known issuers, and secrets that stand in addresses or key files.
#: Secrets may have any length; possessive repeats keep the time linear.  A key without an end reaches to the next key.
ISSUED_RULES = (
    SecretRule("github", "gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abeprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("google", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s/:@]++:[^\s/:@]{3,}+@"),
    SecretRule("private_key", f"-----BEGIN {KEY}[^-]*+(?:-(?!----(?:BEGIN|END) {KEY})[^-]*+)*+(?:-----END {KEY}|(?=-----BEGIN {KEY}))"),
)
SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"


def rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The matches of one rule, as (start, rank, kind, end) in characters.

    Splitting the text at the matches gives what lies between them, so that a
    running sum of lengths tells where each match stands.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def added(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))).cast(SPANS)
        counts = F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.array().cast(SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), added, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    """A name that changes with any rule."""
    return hashlib.sha256(repr([astuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def scan_blobs(documents: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = BASE_RULES + ISSUED_RULES) -> DataFrame:
    """Bring the ledger at path ``ledger`` up to date with ``documents``; return its findings under ``rules``.

    The result has a row for each known content: blob, and spans (start, rank,
    kind, end) in order.  A null text counts as an empty one.  A run that is
    stopped adds nothing; the next one scans the same blobs again.  Runs may
    overlap: a blob that several have scanned is in the result once.
    """
    spark, version = documents.sparkSession, rules_version(rules)
    schema = f"blob binary, spans {SPANS}, rules string"

    def known() -> DataFrame:
        found = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == version)
        return found.select("blob", "spans").dropDuplicates(["blob"])

    spark.createDataFrame([], schema).write.mode("append").partitionBy("rules").parquet(ledger)
    blobs = documents.select(blob_name().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    unseen = blobs.join(known().select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    spans = F.array_sort(F.concat(*(rule_spans(F.col("text"), rule, i) for i, rule in enumerate(rules))))
    scanned = unseen.select("blob", spans.alias("spans"), F.lit(version).alias("rules"))
    scanned.write.mode("append").partitionBy("rules").parquet(ledger)
    return known()


def blob_name(text: str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def redact_secrets(documents: DataFrame, ledger: str, mark: str = "[REDACTED]") -> DataFrame:
    """``documents`` with ``mark`` in place of every secret; all rows and columns stay, a null text as it is."""
    found = scan_blobs(documents, ledger).where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))

    text = F.col("_row")["text"]

    def replaced(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    clean = F.when(F.col("_spans").isNotNull(), F.aggregate("_spans", start, replaced, rest)).otherwise(text)
    # One column holds the row, so that its columns can have any names.
    joined = documents.select(F.struct("*").alias("_row"), blob_name().alias("_blob")).join(found, "_blob", "left")
    return joined.select(*((clean if name == "text" else F.col("_row")[name]).alias(name) for name in documents.columns))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The secrets of every document: how many of each base kind, and all spans as kind:start:end."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan_blobs(documents, ledger or work_dir(spark, "secret_ledger"))
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    told = found.select(
        "blob", *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
    return documents.select("doc_id", blob_name().alias("blob")).join(told, "blob").drop("blob")
