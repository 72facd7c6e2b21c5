"""Profiles of whole tables: per-column statistics, cell quality, type guessing and heavy hitters."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galecast.functions.parsing import DECIMAL_TEXT, ISO_DATE_TEXT, date_sql, number_sql, quote_name, sql_string

log = logging.getLogger(__name__)

# Characters trimmed as white space when deciding whether a cell is blank.
WHITE_SPACE = " \t\n\r\f\v"

# Columns that one scan summarises. Parquet keeps columns apart, so several scans of some columns each read no more than
# one scan of all, and their plans stay small enough for Spark to compile.
SCAN_COLUMNS = 14

_TYPE_NAMES = {T.StringType: "string", T.DoubleType: "double", T.DateType: "date"}


def _type_name(dt) -> str:
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dt, cls):
            return name
    return dt.simpleString()


def _column_groups(columns: list) -> list[list]:
    return [columns[i : i + SCAN_COLUMNS] for i in range(0, len(columns), SCAN_COLUMNS)]


def profile_table(df: DataFrame, approximate: bool = False, relative_error: float = 0.02) -> DataFrame:
    """Per column: type, rows, nulls, distinct non-null values, and smallest and largest values.

    Exact by default: a first aggregation counts each column's values map-side, a second one summarises
    each column. Numbers and text are counted apart, by column number and value, so that numbers have keys
    of fixed width. With `approximate=True` all columns are summarised in one aggregation pass and distinct
    counts are HyperLogLog estimates. Numbers compare as numbers, text by code point and dates as 'YYYY-MM-DD'.
    """
    if approximate:
        return _profile_approximate(df, relative_error)
    kinds = [_type_name(f.dataType) for f in df.schema.fields]
    numbers = [i for i, kind in enumerate(kinds) if kind == "double"]
    texts = [i for i, kind in enumerate(kinds) if kind != "double"]
    parts = [_profile_exact(df, group, "DOUBLE") for group in _column_groups(numbers)]
    parts += [_profile_exact(df, group, "STRING") for group in _column_groups(texts)]
    names = ", ".join(f"struct({sql_string(f.name)} AS name, {sql_string(kind)} AS kind)" for f, kind in zip(df.schema.fields, kinds))
    named = reduce(DataFrame.unionByName, parts).withColumn("_of", F.expr(f"array({names})[_column]"))
    return named.select(
        F.col("_of.name").alias("column_name"), F.col("_of.kind").alias("data_type"), "row_count", "null_count", "distinct_count",
        "min_number", "max_number", "min_text", "max_text",
    )


def _profile_exact(df: DataFrame, columns: list[int], sql_type: str) -> DataFrame:
    cells = ", ".join(f"{i}, CAST({quote_name(df.columns[i])} AS {sql_type})" for i in columns)
    values = df.selectExpr(f"stack({len(columns)}, {cells}) AS (_column, value)").groupBy("_column", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = values.groupBy("_column").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    for name, held in (("number", "DOUBLE"), ("text", "STRING")):
        for end, value in (("min", "lowest"), ("max", "highest")):
            summary = summary.withColumn(f"{end}_{name}", F.col(value) if held == sql_type else F.lit(None).cast(held))
    return summary.drop("lowest", "highest")


def _profile_approximate(df: DataFrame, relative_error: float) -> DataFrame:
    aggs = ["count(1) AS n"]
    rows = []
    for i, f in enumerate(df.schema.fields):
        name = quote_name(f.name)
        kind = _type_name(f.dataType)
        value = f"CAST({name} AS DOUBLE)" if kind == "double" else f"CAST({name} AS STRING)"
        aggs += [
            f"count({name}) AS c{i}",
            f"approx_count_distinct({name}, {relative_error}) AS d{i}",
            f"min({value}) AS lo{i}",
            f"max({value}) AS hi{i}",
        ]
        if kind == "double":
            rows.append(f"{sql_string(f.name)}, {sql_string(kind)}, c{i}, d{i}, lo{i}, hi{i}, CAST(NULL AS STRING), CAST(NULL AS STRING)")
        else:
            rows.append(f"{sql_string(f.name)}, {sql_string(kind)}, c{i}, d{i}, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), lo{i}, hi{i}")
    wide = df.selectExpr(*aggs)
    long = wide.selectExpr(
        "n",
        f"stack({len(rows)}, {', '.join(rows)}) AS (column_name, data_type, non_null, distinct_count, "
        "min_number, max_number, min_text, max_text)",
    )
    return long.select(
        "column_name",
        "data_type",
        F.col("n").alias("row_count"),
        (F.col("n") - F.col("non_null")).alias("null_count"),
        "distinct_count",
        "min_number",
        "max_number",
        "min_text",
        "max_text",
    )


def cell_quality(raw: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per raw text column: null, blank, unreadable and valid cells under its typing rule.

    `columns` maps raw column name to 'double' or 'date'. Each scan counts the cells of some columns in one
    aggregation, whose one row is then unpivoted into one row per column.
    """
    long = reduce(DataFrame.unionByName, [_cell_counts(raw, group) for group in _column_groups(list(columns.items()))])
    return long.select(
        "column_name",
        "total_rows",
        "null_cells",
        "blank_cells",
        (F.col("total_rows") - F.col("null_cells") - F.col("blank_cells") - F.col("valid_cells")).alias("invalid_cells"),
        "valid_cells",
    )


def _cell_counts(raw: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    aggs = ["count(1) AS total_rows"]
    for i, (src, kind) in enumerate(columns):
        c = quote_name(src)
        parsed = number_sql(c) if kind == "double" else date_sql(c)
        blank = f"translate({c}, {sql_string(WHITE_SPACE)}, '') = ''"
        aggs += [
            f"count_if({c} IS NULL) AS n{i}",
            f"count_if({blank}) AS b{i}",
            f"count_if(({parsed}) IS NOT NULL) AS v{i}",
        ]
    rows = ", ".join(f"{sql_string(src.lower())}, n{i}, b{i}, v{i}" for i, (src, _) in enumerate(columns))
    return raw.selectExpr(*aggs).selectExpr(
        "total_rows", f"stack({len(columns)}, {rows}) AS (column_name, null_cells, blank_cells, valid_cells)"
    )


def flag_invalid_columns(quality: DataFrame, max_invalid_share: float) -> DataFrame:
    """Columns whose share of unreadable cells exceeds `max_invalid_share`."""
    share = F.try_divide(F.col("invalid_cells").cast("double"), F.col("total_rows"))
    return quality.select("column_name", share.alias("invalid_share")).filter(F.col("invalid_share") > max_invalid_share)


INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def infer_types(raw: DataFrame, sample_fraction: float | None = None) -> DataFrame:
    """Guess each text column's type from its values, as an exploration read does, and cast to it.

    One aggregation counts, per column, the non-null values and those that read as integers, decimals
    and ISO dates; a column becomes bigint, double or date only when every non-null value fits, else it
    stays text. Leading zeros of codes are lost when a column reads as numbers, as with any inference.
    """
    text_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    source = raw.sample(fraction=sample_fraction, seed=17) if sample_fraction else raw
    aggs = []
    for i, name in enumerate(text_cols):
        c = quote_name(name)
        aggs += [
            f"count({c}) AS n{i}",
            f"count_if({c} RLIKE {sql_string(INTEGER_TEXT)} AND try_cast({c} AS BIGINT) IS NOT NULL) AS i{i}",
            f"count_if({c} RLIKE {sql_string(DECIMAL_TEXT)}) AS d{i}",
            f"count_if({c} RLIKE {sql_string(ISO_DATE_TEXT)} AND try_cast({c} AS DATE) IS NOT NULL) AS t{i}",
        ]
    counts = source.selectExpr(*aggs).collect()[0] if aggs else None
    exprs = []
    for f in raw.schema.fields:
        c = quote_name(f.name)
        if f.name not in text_cols:
            exprs.append(c)
            continue
        i = text_cols.index(f.name)
        n = counts[f"n{i}"]
        if n and counts[f"i{i}"] == n:
            exprs.append(f"try_cast({c} AS BIGINT) AS {c}")
        elif n and counts[f"d{i}"] == n:
            exprs.append(f"try_cast({c} AS DOUBLE) AS {c}")
        elif n and counts[f"t{i}"] == n:
            exprs.append(f"try_cast({c} AS DATE) AS {c}")
        else:
            exprs.append(c)
    return raw.selectExpr(*exprs)


def approx_top_values(df: DataFrame, col: str, k: int, capacity: int = 2000) -> DataFrame:
    """Approximate k most frequent non-null values of `col` with estimated counts, in one pass.

    Each task keeps a frequent-items sketch of at most `capacity` values over its rows, and sketches merge.
    """
    top = df.where(F.col(col).isNotNull()).select(F.explode(F.expr(f"approx_top_k({quote_name(col)}, {k}, {capacity})")).alias("top"))
    return top.select(F.col("top.item").alias("value"), F.col("top.count").alias("estimated_count")).orderBy(F.desc("estimated_count"), "value")
