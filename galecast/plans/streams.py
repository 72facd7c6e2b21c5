"""Named streaming jobs: each reads a landed table in place as a stream, up to what has arrived, and returns the final state.

Output and progress go to a fresh folder of the run under the shared root. To keep a table current over many
runs, call the job of `galecast.streaming.jobs` with a folder that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galecast.operators.typing import typed_weather
from galecast.plans.weather import raw_weather
from galecast.streaming import jobs
from galecast.tables.named import new_monthly_table
from galecast.workspace import new_run_dir, read_input


def _arrivals(spark: SparkSession, data_dir: str, table: str, job: str):
    """(path, schema, output folder) for a stream over one landed table, be it a file or a folder of files."""
    # The file source takes a single file only as a pattern; the braces make one that matches just this name.
    path = f"{data_dir.rstrip('/')}/{{{table}.parquet}}"
    return path, read_input(spark, data_dir, table).schema, new_run_dir(spark, job)


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def stream_postal_daily_ingest(spark: SparkSession, data_dir: str, table: str = "postal_daily_stream") -> DataFrame:
    """The curated postal daily table, started anew and built as weather rows arrive; rows without a key go to quarantine."""
    source, schema, out = _arrivals(spark, data_dir, "postal_daily_raw", "stream_postal_daily_ingest")
    new_monthly_table(typed_weather(raw_weather(spark, data_dir), keep_landing=True), table)
    jobs.ingest_postal_daily_stream(spark, source, schema, out, table=table)
    return jobs.postal_daily_current(spark, table)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean temperature of each date over rows that landed within three days."""
    source, schema, out = _arrivals(spark, data_dir, "postal_daily_raw", "stream_daily_kpis")
    jobs.daily_kpis_stream(spark, source, schema, out, state_partitions=_cores(spark))
    return jobs.daily_kpis_current(spark, out)


def stream_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every delivery as exports arrive."""
    source, schema, out = _arrivals(spark, data_dir, "delivery_raw", "stream_delivery_status")
    jobs.delivery_status_stream(spark, source, schema, out, state_partitions=_cores(spark))
    return jobs.delivery_status_current(spark, out)


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each postal code and hot day."""
    source, schema, out = _arrivals(spark, data_dir, "postal_daily_raw", "stream_heat_alerts")
    jobs.heat_alerts_stream(spark, source, schema, out)
    return jobs.heat_alerts_current(spark, out)


def stream_parse_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents, each parsed once as it arrives."""
    source, schema, out = _arrivals(spark, data_dir, "landing_files", "stream_parse_files")
    jobs.parse_files_stream(spark, source, schema, out)
    return jobs.parsed_files_current(spark, out)
