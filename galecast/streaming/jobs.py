"""Structured Streaming jobs over landed files.

Every job reads a folder of arriving Parquet files as a stream and keeps its progress in a checkpoint
folder, so stopping and restarting (or losing executors) neither loses nor repeats rows:

* file sinks commit each micro-batch through their own metadata log, so readers see every committed row
  exactly once;
* stateful aggregations keep their state in the checkpoint;
* `foreachBatch` writers append under their batch id and a fresh attempt id, and readers take one
  attempt per batch id, so a replayed batch never counts twice; or they merge into a table, where merging
  the same rows again changes nothing.

Runs use the `availableNow` trigger: process what has arrived, then stop; schedule them as often as
fresh data is wanted. Each job also offers the reader of its final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galecast.functions.text import to_celsius
from galecast.operators import documents
from galecast.operators.series import latest_per_key
from galecast.operators.typing import (
    LANDING_COLUMNS,
    WEATHER_VIEW_COLUMNS,
    typed_column_sql,
    typed_deliveries,
    typed_value_sql,
    typed_weather,
)
from galecast.sources.decoders import default_decoder
from galecast.tables.named import merge_latest_by_month, new_monthly_table


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in `folder`, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _run(writer, checkpoint: str, spark: SparkSession | None = None, state_partitions: int | None = None) -> None:
    """Run a query over what has arrived. `state_partitions` sizes the state of a stateful query when it
    first starts; the checkpoint keeps that number for every later run."""
    if spark is not None and state_partitions:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    else:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _idempotent_batch_writer(path: str, reduce=None):
    """foreachBatch function appending each micro-batch under its batch id and a fresh attempt id.

    `reduce(batch, batch_id)`, if given, makes the rows to append.

    A batch replayed after a restart lands under the same batch id with a new attempt id; readers take
    one attempt per batch id, so a replay never counts twice and nothing has to be deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        import uuid

        attempt = uuid.uuid4().hex
        rows = reduce(batch, batch_id) if reduce else batch
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("batch_id", "attempt")
            .parquet(path)
        )
        finished = batch.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string")
        finished.coalesce(1).write.mode("append").parquet(f"{path}_finished")

    return write


def _start_updates(rows: DataFrame, path: str) -> None:
    """Give a folder of batch updates its columns before the first batch, so that it can be read without any."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{path}/batch_id=-1/attempt=start")
    spark.createDataFrame([], "batch_id bigint, attempt string").write.mode("ignore").parquet(f"{path}_finished")


def read_batch_updates(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by `_idempotent_batch_writer`, one finished attempt per batch id.

    An attempt counts as finished once its id is recorded, which happens after all its rows are written.
    """
    updates = spark.read.parquet(path)
    chosen = spark.read.parquet(f"{path}_finished").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return updates.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


# ---- postal daily ingest -------------------------------------------------------------------------


def ingest_postal_daily_stream(
    spark: SparkSession, source: str, schema: T.StructType, out: str, files_per_batch=None, table: str = "postal_daily_stream"
) -> None:
    """Keep the curated postal daily table current as weather rows arrive.

    Two queries share the arriving files: every typed row is appended to the table history, and rows
    without a postal code or a valid date go, as raw text, to quarantine (each input row lands in
    exactly one of the two). A third reads the history, so that rows are typed once, and merges what it gained since
    the last run into the catalog's monthly table `table`, of which only the months that came are rewritten. So the
    table stays as small as its days, and no state is kept.
    """
    raw = read_arrivals(spark, source, schema, files_per_batch)
    key_ok = F.expr(f"{typed_value_sql(raw, 'postal_code')} IS NOT NULL AND ({typed_value_sql(raw, 'date')}) IS NOT NULL")
    typed = typed_weather(raw.filter(key_ok), keep_landing=True)
    _run(typed.writeStream.format("parquet").option("path", f"{out}/history"), f"{out}/_checkpoints/history")
    quarantined = raw.filter(~key_ok)
    _run(quarantined.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{out}/_checkpoints/quarantine")
    if not spark.catalog.tableExists(table):
        new_monthly_table(typed, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_by_month(batch, table, ["postal_code", "date"], ["landed_at", "source_file"])

    stored = read_arrivals(spark, f"{out}/history", typed.schema)
    _run(stored.writeStream.foreachBatch(merge), f"{out}/_checkpoints/merged")


def postal_daily_current(spark: SparkSession, table: str = "postal_daily_stream") -> DataFrame:
    """The curated table: per postal code and day, the version landed last (ties: larger file name)."""
    spark.catalog.refreshTable(table)  # the stream moved its months in a session of its own
    return spark.table(table).select(*WEATHER_VIEW_COLUMNS, *LANDING_COLUMNS)


def postal_daily_history(spark: SparkSession, out: str) -> DataFrame:
    """Every arrived row with a key, typed, as appended."""
    return spark.read.parquet(f"{out}/history")


# ---- daily KPIs of on-time rows --------------------------------------------------------------------

LATE_AFTER_HOURS = 72


def daily_kpis_stream(
    spark: SparkSession, source: str, schema: T.StructType, out: str, files_per_batch=None, state_partitions=None
) -> None:
    """Running per-date counts and mean temperature of rows arriving within three days of their date.

    A row is late when it lands more than 72 hours after its date's midnight (UTC); late rows are kept
    in a side table and counted, never averaged. The per-date state lives in the checkpoint; each
    micro-batch's changed dates are appended under the batch id.
    """
    raw = read_arrivals(spark, source, schema, files_per_batch)
    rows = raw.selectExpr(
        "*", f"{typed_value_sql(raw, 'date')} AS _date", f"{typed_value_sql(raw, 'temperature_avg')} AS _temp"
    ).filter(F.col("_date").isNotNull())
    # Midnight UTC of the row's date plus the allowance, whatever the session time zone.
    deadline = F.timestamp_seconds(F.unix_date("_date").cast("bigint") * 86400 + LATE_AFTER_HOURS * 3600)
    flagged = rows.withColumn("_late", F.col("landed_at") > deadline)
    late_rows = flagged.filter(F.col("_late")).drop("_late", "_date", "_temp")
    _run(late_rows.writeStream.format("parquet").option("path", f"{out}/late_rows"), f"{out}/_checkpoints/late_rows")
    on_time = F.when(~F.col("_late"), F.col("_temp").try_cast("decimal(24,6)"))
    state = flagged.groupBy(F.col("_date").alias("date")).agg(
        F.count(F.when(~F.col("_late"), 1)).alias("observations"),
        F.sum(on_time).alias("temp_sum"),
        F.count(on_time).alias("temp_count"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
    )
    _start_updates(state, f"{out}/updates")
    writer = state.writeStream.outputMode("update").foreachBatch(_idempotent_batch_writer(f"{out}/updates"))
    _run(writer, f"{out}/_checkpoints/kpis", spark, state_partitions)


def daily_kpis_current(spark: SparkSession, out: str) -> DataFrame:
    """The per-date figures as of the last committed micro-batch."""
    updates = read_batch_updates(spark, f"{out}/updates")
    latest = latest_per_key(updates, ["date"], ["batch_id"])
    avg = F.round(F.col("temp_sum") / F.col("temp_count"), 1).cast("double")
    return latest.select("date", "observations", F.when(F.col("temp_count") > 0, avg).alias("avg_temp"), "late_rows")


# ---- delivery status -------------------------------------------------------------------------------


def delivery_status_stream(
    spark: SparkSession, source: str, schema: T.StructType, out: str, files_per_batch=None, state_partitions=None
) -> None:
    """Keep the current state of every delivery: per id, the export with the latest time (ties to the
    larger status). The state is a running maximum in the checkpoint, so arrival order and restarts do
    not matter; each micro-batch upserts its changed deliveries under its batch id."""
    typed = typed_deliveries(read_arrivals(spark, source, schema, files_per_batch), keep_exported_at=True)
    rest = [c for c in typed.columns if c not in ("delivery_id", "exported_at", "status")]
    packed = F.struct("exported_at", "status", *rest)
    state = typed.groupBy("delivery_id").agg(F.max(packed).alias("s")).select("delivery_id", "s.*")
    _start_updates(state, f"{out}/updates")
    writer = state.writeStream.outputMode("update").foreachBatch(_idempotent_batch_writer(f"{out}/updates"))
    _run(writer, f"{out}/_checkpoints/status", spark, state_partitions)


def delivery_status_current(spark: SparkSession, out: str) -> DataFrame:
    """The current state of every delivery."""
    updates = read_batch_updates(spark, f"{out}/updates").drop("batch_id")
    latest = latest_per_key(updates, ["delivery_id"], ["exported_at", "status"])
    cols = [
        "delivery_id", "origin_postal_code", "destination_postal_code", "ship_date", "expected_delivery_date",
        "actual_delivery_date", "package_type", "weight_kg", "priority", "status", "carrier", "customer_name",
        "exported_at",
    ]
    return latest.select(*cols)


# ---- heat alerts -------------------------------------------------------------------------------------

def _new_alerts(path: str):
    """Makes a micro-batch of hot rows into the alerts that earlier batches have not raised."""

    def first_versions(batch: DataFrame, batch_id: int) -> DataFrame:
        first = batch.groupBy("postal_code", "date").agg(F.min(F.struct("landed_at", "source_file", "temperature_c")).alias("_first"))
        raised = read_batch_updates(batch.sparkSession, path).filter(F.col("batch_id") < batch_id).select("postal_code", "date")
        return first.join(raised, ["postal_code", "date"], "left_anti").select(
            "postal_code", "date", "_first.temperature_c", F.col("_first.landed_at").alias("alerted_at")
        )

    return first_versions


def heat_alerts_stream(
    spark: SparkSession, source: str, schema: T.StructType, out: str, threshold_c: float = 30.0, files_per_batch=None
) -> None:
    """One alert per postal code and day, raised by the first hot version to arrive (earliest landed,
    then smallest file within a micro-batch). Each batch is checked against the alerts raised before it, so a
    later cooler correction or a repeat never alerts again, also across restarts."""
    raw = read_arrivals(spark, source, schema, files_per_batch)
    typed = raw.selectExpr(
        typed_column_sql(raw, "postal_code"),
        typed_column_sql(raw, "date"),
        typed_column_sql(raw, "temperature_avg"),
        "landed_at",
        "source_file",
    )
    hot = typed.filter(
        F.col("postal_code").isNotNull() & F.col("date").isNotNull() & (to_celsius("temperature_avg") > F.lit(threshold_c))
    ).select("postal_code", "date", to_celsius("temperature_avg").alias("temperature_c"), "landed_at", "source_file")
    path = f"{out}/alerts"
    _start_updates(hot.select("postal_code", "date", "temperature_c", F.col("landed_at").alias("alerted_at")), path)
    _run(hot.writeStream.foreachBatch(_idempotent_batch_writer(path, _new_alerts(path))), f"{out}/_checkpoints/alerts")


def heat_alerts_current(spark: SparkSession, out: str) -> DataFrame:
    """Every alert raised so far."""
    return read_batch_updates(spark, f"{out}/alerts").drop("batch_id")


# ---- document parsing --------------------------------------------------------------------------------


def parse_files_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, decoder=default_decoder, files_per_batch=None) -> None:
    """Decode landed documents as they arrive; each committed file is decoded once, failures keep their
    error status in the output, where `parse_failures` lists them."""
    files = read_arrivals(spark, source, schema, files_per_batch)
    parsed = documents.parse_documents(files, decoder).select(
        "path",
        F.to_json("parsed").alias("parsed_json"),
        F.expr("CAST(try_variant_get(parsed, '$.error_status', 'string') AS STRING)").alias("error_status"),
    )
    _run(parsed.writeStream.format("parquet").option("path", f"{out}/parsed"), f"{out}/_checkpoints/parsed")


def parsed_files_current(spark: SparkSession, out: str) -> DataFrame:
    """Every decoded file with its parsed value."""
    rows = spark.read.parquet(f"{out}/parsed")
    return rows.select("path", F.parse_json("parsed_json").alias("parsed"))


def parse_failures(spark: SparkSession, out: str) -> DataFrame:
    """Files the decoder could not read, with their error."""
    return spark.read.parquet(f"{out}/parsed").filter(F.col("error_status").isNotNull()).select("path", "error_status")

