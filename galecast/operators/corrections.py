"""What late, corrected and damaged weather rows change: restated monthly means and repaired keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.parsing import date_sql, sql_string

#: A postal code that needs no repair.
SOUND_CODE = r"^[0-9]{5}\z"

WHITE_SPACE = " \t\n\r\f\v"


def restated_monthly(versions: DataFrame, order_cols) -> DataFrame:
    """Per station and month: days and mean temperature as first published and as known now, and the days that changed.

    Reads every typed version of a postal-code day. A month is published 24 hours after its last day ends (UTC), from the
    versions landed by then. One aggregation finds both the published and the current version of each day; a day whose
    station changed counts for the old station as published and for the new one as current.
    """
    version = F.struct(*order_cols, "station_code", "temperature_avg")
    published_at = F.timestamp_seconds((F.unix_date(F.add_months(F.trunc("date", "month"), 1)) + 1).cast("bigint") * 86400)
    days = versions.filter(F.col("postal_code").isNotNull() & F.col("date").isNotNull()).groupBy("postal_code", "date").agg(
        F.max(version).alias("now"), F.max(F.when(F.col("landed_at") <= published_at, version)).alias("then")
    )
    same = F.col("then").isNotNull() & F.col("now.temperature_avg").eqNullSafe(F.col("then.temperature_avg")) & F.col("now.station_code").eqNullSafe(F.col("then.station_code"))
    sides = F.array_compact(
        F.array(
            F.struct(F.lit(True).alias("current"), F.col("now.station_code"), F.col("now.temperature_avg").alias("t"), (~same).alias("restated")),
            F.when(
                F.col("then").isNotNull(),
                F.struct(F.lit(False).alias("current"), F.col("then.station_code"), F.col("then.temperature_avg").alias("t"), F.lit(False).alias("restated")),
            ),
        )
    )
    counted = days.select(F.trunc("date", "month").alias("month_start"), F.inline(sides)).groupBy("station_code", "month_start")
    return counted.agg(
        F.count_if(~F.col("current")).alias("published_days"),
        F.count_if("current").alias("current_days"),
        F.avg(F.when(~F.col("current"), F.col("t"))).alias("published_avg"),
        F.avg(F.when(F.col("current"), F.col("t"))).alias("current_avg"),
        F.count_if("restated").alias("restated_days"),
    )


def repaired_code_sql(code: str) -> str:
    """SQL text of a postal code without outer white space, lost leading zeros or the four digits of its delivery route."""
    bare = f"trim(BOTH {sql_string(WHITE_SPACE)} FROM {code})"
    return f"CASE WHEN {bare} RLIKE '^[0-9]{{1,4}}\\\\z' THEN lpad({bare}, 5, '0') WHEN {bare} RLIKE '^[0-9]{{5}}(-[0-9]{{4}})?\\\\z' THEN left({bare}, 5) END"


def repaired_date_sql(date: str, source_file: str) -> str:
    """SQL text of a date written as YYYY-MM-DD or DD/MM/YYYY, else the one that the folders of the landed file name."""
    turned = f"regexp_replace({date}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})\\\\z', '$3-$2-$1')"
    folders = f"replace(trim(BOTH '/' FROM regexp_extract({source_file}, '/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/', 0)), '/', '-')"
    return f"coalesce({date_sql(date)}, {date_sql(turned)}, try_cast({folders} AS DATE))"


def judge_repairs(repaired: DataFrame, sound: DataFrame, order_cols) -> DataFrame:
    """The best repaired row of each postal-code day, how many there were, and what it means for the day.

    `outcome` is 'recovered' for a day without a sound row, 'replaces' if the row landed after all sound rows of the day,
    else 'superseded'. Repaired rows are few, so only their days are looked up among the sound ones.
    """
    keys = ["postal_code", "date"]
    rest = [c for c in repaired.columns if c not in keys and c not in order_cols]
    best = repaired.groupBy(*keys).agg(F.count(F.lit(1)).alias("repaired_rows"), F.max(F.struct(*order_cols, *rest)).alias("_best")).select(*keys, "repaired_rows", "_best.*")
    known = sound.select(*keys, F.col("landed_at").alias("_landed")).join(best.select(*keys), keys, "left_semi")
    known = known.groupBy(*keys).agg(F.max("_landed").alias("_landed"))
    outcome = F.when(F.col("_landed").isNull(), "recovered").when(F.col("landed_at") > F.col("_landed"), "replaces").otherwise("superseded")
    return best.join(known, keys, "left").withColumn("outcome", outcome).drop("_landed")
