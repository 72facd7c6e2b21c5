"""Named data-quality and exploration jobs over the landed weather rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.operators import profiling
from galecast.operators.typing import typed_columns, typed_weather, weather_column_type, weather_source_columns
from galecast.plans.weather import raw_weather
from galecast.tables.snapshots import overwrite_table
from galecast.workspace import new_run_dir

log = logging.getLogger(__name__)

# Share of unreadable cells above which a column is flagged for attention.
DEFAULT_MAX_INVALID_SHARE = 0.01


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed weather column: type, nulls, exact distinct count, smallest and largest values."""
    return profiling.profile_table(typed_weather(raw_weather(spark, data_dir)))


def weather_cell_quality(spark: SparkSession, data_dir: str, max_invalid_share: float = DEFAULT_MAX_INVALID_SHARE) -> DataFrame:
    """Null, blank, unreadable and valid cells per numeric or date column, written as a report.

    Columns whose unreadable share exceeds the caller's threshold are flagged in the log; the report has
    one row per column, so reading the flags back is bounded by the column count.
    """
    raw = raw_weather(spark, data_dir)
    typed = {c: weather_column_type(c.lower()) for c in weather_source_columns(raw)}
    report = profiling.cell_quality(raw, {c: t for c, t in typed.items() if t in ("double", "date")})
    stored = overwrite_table(spark, report, f"{new_run_dir(spark, 'weather_cell_quality')}/cell_quality", new=True)
    flagged = sorted(r["column_name"] for r in profiling.flag_invalid_columns(stored, max_invalid_share).collect())
    if flagged:
        log.warning("columns with more than %.2f%% unreadable cells: %s", 100 * max_invalid_share, flagged)
    return stored


def approx_top_conditions(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The eight most frequent short phrases with estimated counts, from one bounded-memory pass."""
    phrases = typed_columns(raw_weather(spark, data_dir), ["phrase_short"])
    top = profiling.approx_top_values(phrases, "phrase_short", k)
    return top.select(F.col("value").alias("weather_condition"), F.col("estimated_count").cast("bigint"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed weather text with each column's type guessed from its values (exploration only)."""
    return profiling.infer_types(raw_weather(spark, data_dir))
