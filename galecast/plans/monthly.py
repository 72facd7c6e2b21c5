"""The curated monthly station table over time: upserts of change batches, history, time travel, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.operators.series import latest_per_key
from galecast.plans.weather import curate_monthly_averages
from galecast.tables.merge import export_csv, read_exported_csv
from galecast.tables.snapshots import SPAN, SnapshotTable
from galecast.workspace import new_run_dir, read_input

MONTHLY_KEYS = ("station_code", "month")
MONTHLY_MEASURES = ("avg_temperature", "avg_wind_speed", "avg_rain_lwe")


def change_batches(changes: DataFrame) -> list[tuple]:
    """(batch_time, batch_id) of every batch in application order.

    One small row per batch reaches the driver, which schedules the batches one after another.
    """
    rows = changes.select("batch_time", "batch_id").distinct().orderBy("batch_time", "batch_id").collect()
    return [(r["batch_time"], r["batch_id"]) for r in rows]


def batch_source(changes: DataFrame, batch_id: int) -> DataFrame:
    """One batch's effective changes: keys present, and per key the row with the largest change_id."""
    rows = changes.filter(
        (F.col("batch_id") == F.lit(batch_id)) & F.col("station_code").isNotNull() & F.col("month").isNotNull()
    ).select("station_code", F.col("month").cast("int").alias("month"), "change_id", *MONTHLY_MEASURES)
    return latest_per_key(rows, MONTHLY_KEYS, ["change_id"]).drop("change_id")


def apply_change_batches(spark: SparkSession, table: SnapshotTable, changes: DataFrame) -> DataFrame:
    """Upsert every change batch not yet recorded in the table history, one new version per batch.

    The version after batch N holds, for each key, the values of the last change at or before N (or the
    table's current values when no batch touched the key), so all pending versions are built in one job:
    a window over each key's changes (at most one per batch, so a bounded group) finds how long each
    value stays current, and each value is written once with those versions. The versions are recorded in
    the history together at the end; a batch already recorded is skipped, so a stopped run resumes at the
    first unrecorded batch and applies none twice.
    """
    done = {e["batch_id"] for e in table.entries() if e["operation"] == "MERGE"}
    pending = [b for _, b in change_batches(changes) if b not in done]
    if not pending:
        return table.read()
    current = table.entries()[-1]["version"]
    last = current + len(pending)
    numbering = spark.createDataFrame(
        [(b, current + i + 1) for i, b in enumerate(pending)], "batch_id bigint, version bigint"
    )
    keys, cols = list(MONTHLY_KEYS), [*MONTHLY_KEYS, *MONTHLY_MEASURES]
    base = table.read().select(*cols)
    keyed = F.col("station_code").isNotNull() & F.col("month").isNotNull()
    rows = changes.filter(keyed).join(F.broadcast(numbering), "batch_id").select(
        "station_code", F.col("month").cast("int").alias("month"), "change_id", *MONTHLY_MEASURES, "version"
    )
    per_batch = latest_per_key(rows, [*keys, "version"], ["change_id"]).drop("change_id")
    events = base.filter(keyed).withColumn("version", F.lit(current).cast("bigint")).unionByName(per_batch)
    following = F.lead("version").over(Window.partitionBy(*keys).orderBy("version"))
    since, until = SPAN
    spans = events.withColumn(until, F.coalesce(following - 1, F.lit(last).cast("bigint")))
    spans = spans.withColumn(since, F.greatest(F.col("version"), F.lit(current + 1).cast("bigint")))
    versions = spans.filter(F.col(until) >= F.col(since)).select(*cols, *SPAN)
    unkeyed = base.filter(~keyed).select(*cols, F.lit(current + 1).cast("bigint").alias(since), F.lit(last).cast("bigint").alias(until))
    added = dict(events.groupBy(*keys).agg(F.min("version").alias("first")).groupBy("first").count().collect())
    count = base.filter(~keyed).count() + added.get(current, 0)
    entries = []
    for v, batch_id in enumerate(pending, current + 1):
        count += added.get(v, 0)
        entries.append((v, "MERGE", batch_id, count))
    table.write_versions(versions.unionByName(unkeyed), entries)
    return table.read()


def _curated_with_changes(spark: SparkSession, data_dir: str) -> SnapshotTable:
    path = f"{new_run_dir(spark, 'monthly_changes')}/monthly_averages"
    curate_monthly_averages(spark, data_dir, table_path=path, new_table=True)
    table = SnapshotTable(spark, path)
    apply_change_batches(spark, table, read_input(spark, data_dir, "monthly_changes"))
    return table


def apply_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the monthly table (version 0), upsert every change batch in order, return the final table."""
    return _curated_with_changes(spark, data_dir).read()


def monthly_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The write history of the monthly table after the overwrite and every change batch."""
    return (
        _curated_with_changes(spark, data_dir)
        .history()
        .select("version", "operation", "batch_id", "row_count", "written_at", "written_by")
    )


def monthly_version_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table as it was at version 0, before any change batch."""
    return _curated_with_changes(spark, data_dir).read(0)


def export_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated monthly table as CSV files with a header to a new folder and read it back."""
    monthly = curate_monthly_averages(spark, data_dir)
    folder = f"{new_run_dir(spark, 'export_monthly_csv')}/monthly_csv"
    export_csv(monthly, folder)
    return read_exported_csv(spark, folder, monthly.schema)
