"""Catalog tables under fixed names that later runs replace or merge into.

No write touches files that an earlier one left. New rows go to a folder of their own, and then the catalog is told that
the table, or the months of it that changed, now lies there. So a write that dies leaves the table as it was, readers at
work keep their files, and nothing is deleted; files that no table points at any more can be removed by the owner of the
storage. One writer for each table at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from galecast.functions.parsing import quote_name, sql_string
from galecast.workspace import new_run_dir

#: The column that tells a monthly table's partitions apart: the first day of the month.
MONTH = "month_start"


class Merged(NamedTuple):
    """Keys that a merge added, and keys that the table already held."""

    inserted: int
    replaced: int


def _quoted(name: str) -> str:
    return ".".join(quote_name(part) for part in name.split("."))


def _schema_sql(rows: DataFrame) -> str:
    return ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in rows.schema)


def _make_way(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of a table whose files are not the catalog's own; they stay where they are."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} is a {kind} table or view that was not written here; choose another name")
        spark.sql(f"DROP TABLE {_quoted(name)}")


def replace_table(rows: DataFrame, name: str) -> DataFrame:
    """Store rows as the table `name` (`table` or `schema.table`), in place of what it held, and read them back."""
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, 'tables')}/{name}"
    rows.write.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == rows.dtypes and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION {sql_string(path)}")
        spark.catalog.refreshTable(name)
    else:
        _make_way(spark, name)
        spark.sql(f"CREATE TABLE {_quoted(name)} ({_schema_sql(rows)}) USING parquet LOCATION {sql_string(path)}")
    return spark.table(name)


def new_monthly_table(rows: DataFrame, name: str) -> None:
    """Start the table `name` without rows, with the columns of `rows`, kept in one partition for each month."""
    spark = rows.sparkSession
    _make_way(spark, name)
    path = f"{new_run_dir(spark, 'tables')}/{name}"
    spark.sql(
        f"CREATE TABLE {_quoted(name)} ({_schema_sql(rows)}, {MONTH} date) USING parquet "
        f"PARTITIONED BY ({MONTH}) LOCATION {sql_string(path)}"
    )


def merge_latest_by_month(rows: DataFrame, name: str, keys, order_cols, date_col: str = "date", months: list[dt.date] | None = None) -> Merged:
    """Merge rows into a monthly table that holds, for each key, the row with the largest `order_cols`.

    Only the months that the rows fall in are read and written anew. `months` names them if the caller knows them
    already. `date_col` belongs to the keys and is never null. Merging rows a second time changes no value.
    """
    spark, keys = rows.sparkSession, list(keys)
    arrived = rows.withColumn(MONTH, F.trunc(date_col, "month"))
    if months is None:
        months = [row[0] for row in arrived.select(MONTH).distinct().collect()]  # as many as the calendar has
    if not months:
        return Merged(0, 0)
    stored = spark.table(name).where(F.col(MONTH).isin(months))
    both = stored.withColumn("_stored", F.lit(True)).unionByName(arrived.withColumn("_stored", F.lit(False)))
    rest = [c for c in rows.columns if c not in keys and c not in order_cols]
    packed = ", ".join(quote_name(c) for c in [*order_cols, *rest])
    latest = both.groupBy(*keys, MONTH).agg(
        F.expr(f"max(struct({packed}))").alias("_latest"), F.max("_stored").alias("_known"), F.min("_stored").alias("_unchanged")
    )
    columns = [quote_name(c) if c in keys else f"_latest.{quote_name(c)}" for c in rows.columns]
    watch = Observation(f"merge_{uuid.uuid4().hex[:12]}")
    # Rows of a month go to as many tasks as its size asks for, so that each month gets few files.
    dealt = latest.selectExpr(*columns, MONTH, "_known", "_unchanged").hint("rebalance", MONTH)
    counted = dealt.observe(
        watch, F.expr("count_if(NOT _unchanged AND NOT _known)").alias("inserted"), F.expr("count_if(NOT _unchanged AND _known)").alias("replaced")
    )
    path = f"{new_run_dir(spark, 'tables')}/{name}"
    counted.drop("_known", "_unchanged").write.partitionBy(MONTH).parquet(path)
    _point_months(spark, name, path, months)
    return Merged(**watch.get)


def _point_months(spark: SparkSession, name: str, path: str, months: list[dt.date]) -> None:
    present = {row[0] for row in spark.sql(f"SHOW PARTITIONS {_quoted(name)}").collect()}
    new = []
    for month in months:
        place = f"PARTITION ({MONTH} = DATE '{month}')", f"LOCATION {sql_string(f'{path}/{MONTH}={month}')}"
        if f"{MONTH}={month}" in present:
            spark.sql(f"ALTER TABLE {_quoted(name)} {place[0]} SET {place[1]}")
        else:
            new.append(" ".join(place))
    if new:
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD {' '.join(new)}")
    spark.catalog.refreshTable(name)
