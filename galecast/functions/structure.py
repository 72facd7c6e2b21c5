"""Helpers for nested values: arrays, structs and semi-structured (variant) columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_elements(arr: str | Column, fn) -> Column:
    """Apply `fn` (Column -> Column) to every array item, keeping order."""
    return F.transform(_col(arr), fn)


def variant_field(v: str | Column, path: str, data_type: str = "string") -> Column:
    """Read `path` (e.g. '$.document.elements') from a variant, cast safely; null when absent or unfit."""
    return F.try_variant_get(_col(v), path, data_type)


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Turn the fields of struct column `col` into top-level columns, keeping the other columns."""
    others = [F.col(c) for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")
