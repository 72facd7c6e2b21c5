"""Named jobs about late, corrected and damaged weather rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.parsing import quote_name, sql_string
from galecast.operators import corrections
from galecast.operators.typing import LANDING_COLUMNS, typed_column_sql, typed_columns, typed_value_sql, typed_weather, weather_source_columns
from galecast.plans.series import DAY_KEYS, VERSION_ORDER
from galecast.plans.weather import raw_weather
from galecast.tables.named import merge_latest_by_month, new_monthly_table, replace_table


def restated_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and corrected rows changed each station's monthly mean temperature after its publication."""
    columns = [*DAY_KEYS, *VERSION_ORDER, "station_code", "temperature_avg"]
    return corrections.restated_monthly(typed_columns(raw_weather(spark, data_dir), columns), VERSION_ORDER)


def repair_weather_keys(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Repair damaged postal codes and dates, and merge the days won back into a curated table.

    `table` names a monthly table of earlier runs; without it one is started from the sound rows, as
    `postal_daily_repaired`. The repaired rows are kept in `<table>_repairs`, and those beyond repair, as they landed,
    in `<table>_unrepaired`.
    """
    raw = raw_weather(spark, data_dir)
    name = table or "postal_daily_repaired"
    code, date = (quote_name({c.lower(): c for c in raw.columns}[key]) for key in DAY_KEYS)
    is_sound = F.expr(f"coalesce({code} RLIKE {sql_string(corrections.SOUND_CODE)}, false) AND ({typed_value_sql(raw, 'date')}) IS NOT NULL")
    sound, damaged = raw.filter(is_sound), raw.filter(~is_sound)
    new_code, new_date = corrections.repaired_code_sql(code), corrections.repaired_date_sql(date, "source_file")
    repairable = F.expr(f"({new_code}) IS NOT NULL AND ({new_date}) IS NOT NULL")
    replace_table(damaged.filter(~repairable), f"{name}_unrepaired")

    others = [c.lower() for c in weather_source_columns(raw) if c.lower() not in DAY_KEYS]
    fixed = damaged.filter(repairable).selectExpr(
        f"{new_code} AS postal_code", f"{new_date} AS date", f"{code} AS landed_code", *[typed_column_sql(raw, c) for c in [*others, *LANDING_COLUMNS]]
    )
    judged = corrections.judge_repairs(fixed, typed_columns(sound, [*DAY_KEYS, "landed_at"]), [*VERSION_ORDER, "landed_code"])
    repairs = replace_table(judged, f"{name}_repairs")

    typed = typed_weather(sound, keep_landing=True)
    if table is None or not spark.catalog.tableExists(name):
        new_monthly_table(typed, name)
        merge_latest_by_month(typed, name, DAY_KEYS, VERSION_ORDER)
    merge_latest_by_month(repairs.filter("outcome <> 'superseded'").select(*typed.columns), name, DAY_KEYS, VERSION_ORDER)
    return repairs.select(*DAY_KEYS, "repaired_rows", "temperature_avg", "outcome")
