"""Catalog tables and views: create-as-select, session views and stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table_as(spark: SparkSession, name: str, query: str, args: dict | None = None) -> DataFrame:
    """Create or replace a catalog table from a SQL query (values bound as parameters) and return it."""
    spark.sql(query, args=args or {}).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def stored_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Store a view definition in the catalog; the query runs again on every read.

    Stored views may only refer to catalog tables or file paths, not to session views.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def filter_by_parameter(spark: SparkSession, table: str, column: str, value) -> DataFrame:
    """Rows of a table (named at run time) whose column equals a value; both are bound, not spliced."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) = :value",
        args={"table": table, "column": column, "value": value},
    )


def filter_current_user(df: DataFrame, col: str = "member") -> DataFrame:
    """Rows whose membership column names the user running the query."""
    return df.filter(F.col(col) == F.expr("current_user()"))
