"""Set up the whole weather schema from landed CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.parsing import quote_name
from galecast.operators import stations
from galecast.operators.typing import typed_deliveries, typed_limits, typed_weather
from galecast.plans.logistics import DELIVERY_TABLE, LIMITS_TABLE
from galecast.plans.weather import MEASUREMENT_TABLE, STATION_TABLE, WEATHER_TABLE
from galecast.sources.readers import read_csv_raw
from galecast.tables.named import replace_table


def landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as text rows, in which an empty text means a missing value."""
    rows = read_csv_raw(spark, path)
    return rows.selectExpr(*[f"nullif({quote_name(c)}, '') AS {quote_name(c)}" for c in rows.columns])


def null_counts(table: str, rows: DataFrame) -> DataFrame:
    """Rows and nulls of each column of a table, in one pass over it."""
    counts = ", ".join(f"named_struct('column_name', '{c}', 'null_count', count_if({quote_name(c)} IS NULL))" for c in rows.columns)
    summary = rows.selectExpr("count(*) AS row_count", f"array({counts}) AS columns")
    return summary.select(F.lit(table).alias("table_name"), "row_count", F.inline("columns")).select("table_name", "column_name", "row_count", "null_count")


def load_tables_from_csv(spark: SparkSession, weather: str, deliveries: str, limits: str) -> DataFrame:
    """Build five tables from folders of CSV files, in place of earlier ones, and report the nulls of each column.

    The tables have fixed names: the typed weather, its station locations and measurements, the delivery schedule
    and the package limits. The two derived tables are built from the stored weather table, so the files are parsed
    once. Texts may hold line breaks, so Spark reads each file in one task: land many files rather than a large one.
    """
    metric = replace_table(typed_weather(landed_csv(spark, weather)), WEATHER_TABLE)
    tables = {
        WEATHER_TABLE: metric,
        STATION_TABLE: replace_table(stations.station_dimension(metric), STATION_TABLE),
        MEASUREMENT_TABLE: replace_table(stations.measurement_fact(metric), MEASUREMENT_TABLE),
        DELIVERY_TABLE: replace_table(typed_deliveries(landed_csv(spark, deliveries)), DELIVERY_TABLE),
        LIMITS_TABLE: replace_table(typed_limits(landed_csv(spark, limits)), LIMITS_TABLE),
    }
    return reduce(DataFrame.unionByName, (null_counts(name, rows) for name, rows in tables.items()))
