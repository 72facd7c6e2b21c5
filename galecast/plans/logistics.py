"""Named delivery jobs: typed schedule and limits, validation, weather risk and delivery performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.operators import deliveries
from galecast.operators.typing import DELIVERY_COLUMNS, typed_columns, typed_deliveries, typed_limits
from galecast.plans.weather import raw_weather
from galecast.tables.named import merge_latest_by_month, new_monthly_table, replace_table
from galecast.tables.snapshots import overwrite_table
from galecast.workspace import new_run_dir, read_input


# Fixed names of the curated tables; each run of a job replaces its table.
DELIVERY_TABLE = "delivery_schedule"
LIMITS_TABLE = "package_weather_sensitivity"


def raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed delivery exports."""
    return read_input(spark, data_dir, "delivery_raw")


def limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed package weather limits."""
    return typed_limits(read_input(spark, data_dir, "package_limits_raw"))


def ingest_delivery_schedule(spark: SparkSession, data_dir: str, table: str = DELIVERY_TABLE) -> DataFrame:
    """Type the delivery export (three dates and the weight) and replace the schedule table."""
    return replace_table(typed_deliveries(raw_deliveries(spark, data_dir)), table)


def ingest_package_limits(spark: SparkSession, data_dir: str, table: str = LIMITS_TABLE) -> DataFrame:
    """Type the package weather limits and replace the limits table."""
    return replace_table(limits(spark, data_dir), table)


def risk_weather(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """The latest landed weather of each postal code and day, with the columns that limits are checked against."""
    columns = [*deliveries.RISK_WEATHER_COLUMNS, *extra]
    weather = typed_columns(raw_weather(spark, data_dir), ["postal_code", "date", "landed_at", "source_file", *columns])
    return deliveries.latest_weather_per_day(weather, columns)


def current_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery once, as last exported."""
    return deliveries.current_deliveries(typed_deliveries(raw_deliveries(spark, data_dir), keep_exported_at=True))


def risked_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed delivery row with its breaches and risk class."""
    return deliveries.weather_risk(typed_deliveries(raw_deliveries(spark, data_dir)), risk_weather(spark, data_dir), limits(spark, data_dir))


def delivery_weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery row with the package limits its destination weather breaches and a risk class."""
    return risked_deliveries(spark, data_dir).select(
        "delivery_id", "destination_postal_code", "expected_delivery_date", "package_type", "breaches", "risk"
    )


def delay_by_weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, completed deliveries and mean delay in days per weather risk class."""
    return deliveries.delay_by_risk(risked_deliveries(spark, data_dir))


def risk_deliveries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, those at risk and those of unknown risk per expected date and package type."""
    return deliveries.risk_by_day(risked_deliveries(spark, data_dir))


def carrier_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and on-time counts and the on-time rate per carrier and expected month."""
    return deliveries.on_time_rate(current_deliveries(spark, data_dir))


def delivery_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivery rows into the curated schedule (valid) and a quarantine with every failed check."""
    raw = raw_deliveries(spark, data_dir)
    typed = typed_deliveries(raw.withColumn("_raw_weight", F.col("weight_kg")), keep_exported_at=True, extra=["_raw_weight"])
    checked = deliveries.validate_deliveries(typed, limits(spark, data_dir))
    run = new_run_dir(spark, "delivery_rejects")
    overwrite_table(spark, checked.filter(F.size("reasons") == 0).select(*DELIVERY_COLUMNS), f"{run}/delivery_schedule", new=True)
    rejected = checked.filter(F.size("reasons") > 0).select(
        "delivery_id", "package_type", F.col("_raw_weight").alias("weight_kg"), "exported_at", "reasons"
    )
    return overwrite_table(spark, rejected, f"{run}/delivery_quarantine", new=True)


def carrier_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each carrier's current work is exposed to weather beyond package limits, per month."""
    risked = deliveries.weather_risk(current_deliveries(spark, data_dir), risk_weather(spark, data_dir), limits(spark, data_dir))
    return deliveries.weather_exposure(risked)


def reschedule_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open deliveries at weather risk, each with the next day on which the weather at its destination is fit for it."""
    weather, types = risk_weather(spark, data_dir), limits(spark, data_dir)
    unfinished = F.col("status").isNull() | ~F.col("status").isin("delivered", "cancelled")
    current = current_deliveries(spark, data_dir).filter(F.col("actual_delivery_date").isNull() & unfinished)
    at_risk = deliveries.weather_risk(current, weather, types).filter(F.col("risk") == "at_risk")
    return deliveries.next_ok_days(at_risk, weather, types).select(
        "delivery_id", "destination_postal_code", "package_type", "expected_delivery_date", "next_ok_date", "days_later"
    )


def package_month_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each month's weather at each station breaks the limits of each package type."""
    return deliveries.risk_by_month(risk_weather(spark, data_dir, ["station_code"]), limits(spark, data_dir))


def delivery_weather_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether deliveries at weather risk arrived late more often than others, per package type."""
    dated = F.col("expected_delivery_date").isNotNull() & F.col("actual_delivery_date").isNotNull()
    done = current_deliveries(spark, data_dir).filter((F.col("status") == "delivered") & dated)
    return deliveries.outcomes_by_risk(deliveries.weather_risk(done, risk_weather(spark, data_dir), limits(spark, data_dir)))


def delivery_status_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every delivery's statuses over time, kept in a table that later exports extend.

    `table` names the history of earlier runs; without it one is started as `delivery_status_periods`. The exports are
    kept beside it in `<table>_exports`, so that one that arrives late can split or shift the periods already stored.
    Only deliveries with exports in this run get new periods.
    """
    name = table or "delivery_status_periods"
    arrived = deliveries.counted_exports(raw_deliveries(spark, data_dir))
    started = table is not None and spark.catalog.tableExists(name)
    if not started:
        new_monthly_table(arrived, f"{name}_exports")
    merge_latest_by_month(arrived, f"{name}_exports", ["delivery_id", "exported_at", "export_day"], ["status"], date_col="export_day")
    exports = spark.table(f"{name}_exports").select("delivery_id", "exported_at", "status")
    if not started:
        return replace_table(deliveries.status_periods(exports), name)
    touched = arrived.select("delivery_id").distinct()
    fresh = deliveries.status_periods(exports.join(touched, "delivery_id", "left_semi"))
    return replace_table(spark.table(name).join(touched, "delivery_id", "left_anti").unionByName(fresh), name)
