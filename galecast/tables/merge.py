"""Upserts and exports over versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.parsing import quote_name


class DuplicateSourceKey(ValueError):
    """Raised when a merge source holds the same non-null key twice."""


def merge_upsert(target: DataFrame, source: DataFrame, keys, update_cols, check_unique: bool = True) -> DataFrame:
    """Update `update_cols` of target rows whose key matches a source row; insert unmatched source rows.

    Target rows no source row matches stay as they are, and nothing is deleted. Keys match with plain
    equality, so a null key never matches. A source value, null or NaN included, replaces the target
    value as it is. Source columns the target lacks are ignored; values are cast to the target's types.
    The merge is one full outer join on the keys.
    """
    keys = list(keys)
    update_cols = list(update_cols)
    types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    q = quote_name
    src = source.selectExpr(*[f"CAST({q(c)} AS {types[c]}) AS {q('_s_' + c)}" for c in keys + update_cols])
    src = src.filter(" AND ".join(f"{q('_s_' + k)} IS NOT NULL" for k in keys)) if keys else src
    if check_unique:
        dup = src.groupBy(*[f"_s_{k}" for k in keys]).count().filter(F.col("count") > 1).limit(1).count()
        if dup:
            raise DuplicateSourceKey(f"merge source repeats a key of {keys}")
    t = target.withColumn("_t", F.lit(True))
    s = src.withColumn("_s", F.lit(True))
    cond = F.expr(" AND ".join(f"{q(k)} = {q('_s_' + k)}" for k in keys))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(f"CASE WHEN _t IS NOT NULL THEN {q(c)} ELSE {q('_s_' + c)} END AS {q(c)}")
        elif c in update_cols:
            out.append(f"CASE WHEN _s IS NOT NULL THEN {q('_s_' + c)} ELSE {q(c)} END AS {q(c)}")
        else:
            out.append(f"CASE WHEN _t IS NOT NULL THEN {q(c)} END AS {q(c)}")
    return t.join(s, cond, "full_outer").selectExpr(*out)


#: Stands for an empty text while exported files are read.
EMPTY_TEXT = "\ue000empty\ue000"

# RFC 4180 style: quotes doubled inside quoted text; a null is an empty field, an empty text is "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV files with one header line each, quoting text with commas, quotes or line
    breaks RFC 4180 style; nulls are empty fields. The folder must not exist yet.

    Doubles are written with enough digits to read back unchanged. An empty text is written as "", which
    `read_exported_csv` tells from a null.
    """
    writer = df.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by `export_csv` back with a fixed schema."""
    # Spark would take an empty text for a null; so "" is first read as a text that no table holds.
    reader = spark.read.schema(schema).option("multiLine", "true").option("emptyValue", EMPTY_TEXT)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    texts = {f.name for f in schema if f.dataType.simpleString() == "string"}
    rows = reader.csv(path)
    return rows.select([F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns])
