"""Secrets in texts, scanned incrementally through a ledger of what has been scanned before.

A text is known by the SHA-256 of its content, whatever path or version of a file it stands under. The ledger
holds the findings of each content under each version of the rules. A scan looks only at contents that the
ledger doesn't have for the current rules, and joins the findings to every row that carries the content.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.workspace import new_run_dir, read_input, ship_package

#: Kind, pattern, group whose length counts, least length. A match that is too short is dropped after the search.
RULES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
    ("key_block", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 0),
    ("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
#: Raise with every change of RULES, so that known contents are scanned again.
RULES_VERSION = "2"

_FINDINGS = "array<struct<kind: string, start: int, stop: int>>"
_FINDINGS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


def find_secrets(text: str, rules=RULES) -> list[dict]:
    """Spans of secrets in code points, end exclusive, by start and then in the order of the rules."""
    spans = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        for match in re.finditer(pattern, text, re.ASCII):
            if match.end(group) - match.start(group) >= least:
                spans.append((match.start(), order, kind, match.end()))
    return [{"kind": kind, "start": start, "stop": stop} for start, _, kind, stop in sorted(spans)]


def _finder(rules):
    @F.arrow_udf(_FINDINGS)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_secrets(text, rules) for text in texts.to_pylist()], _FINDINGS_ARROW)

    return find


def scan_new_contents(versions: DataFrame, ledger: str, text_col: str = "text", rules=RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan the contents that the ledger lacks for these rules, add them to it, and return its findings.

    `ledger` is a folder of Parquet files in a place that all executors reach; it is made if there is none.
    The result has one row for each content known under these rules: content_id, findings. A null text counts
    as empty. Copies of a text are merged where they are read, before any text is sent on.
    """
    spark = versions.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    schema = f"content_id binary, rules_version string, findings {_FINDINGS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)

    def known() -> DataFrame:
        return spark.read.schema(schema).parquet(ledger).where(F.col("rules_version") == rules_version)

    contents = versions.groupBy(F.unhex(F.sha2(text, 256)).alias("content_id")).agg(F.any_value(text).alias("text"))
    unseen = contents.join(known(), "content_id", "left_anti")
    scanned = unseen.select("content_id", F.lit(rules_version).alias("rules_version"), _finder(rules)(F.col("text")).alias("findings"))
    scanned.write.mode("append").parquet(ledger)
    return known().groupBy("content_id").agg(F.any_value("findings").alias("findings"))


def secrets_by_row(versions: DataFrame, ledger: str, keys: list[str], text_col: str = "text", rules=RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """The columns `keys` of every row (its path, its version) with the findings in its text."""
    findings = scan_new_contents(versions, ledger, text_col, rules, rules_version)
    rows = versions.select(*keys, F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("_content"))
    return rows.join(findings, rows["_content"] == findings["content_id"]).select(*keys, "findings")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind and all spans.

    `ledger` is the folder of a ledger that lasts, so that later runs scan new contents only; without it a run starts
    one of its own.
    """
    found = secrets_by_row(read_input(spark, data_dir, "documents"), ledger or new_run_dir(spark, "secret_ledger"), ["doc_id"])
    base = [kind for kind, *_ in RULES[:3]]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of(*kinds):
        return F.filter("findings", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts,
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
