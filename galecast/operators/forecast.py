"""Temperature forecasts one day ahead, from each postal code's own earlier days."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A temperature that stands for a missing one.
MISSING = -999.0
#: What a forecast is made from: the last day, means over some days back and over all so far, and the season.
FEATURES = ["last_day", "mean_3", "mean_7", "mean_30", "mean_so_far", "season_sin", "season_cos"]


def day_ahead_rows(latest: DataFrame) -> DataFrame:
    """For every day with a temperature, the day after it: its features, and its own temperature where there is one.

    Reads postal_code, date and temperature_avg. Every feature comes from days before the one that it is for. A window
    holds one postal code's days, a bounded group.
    """
    t = F.col("temperature_avg")
    known = latest.filter(t.isNotNull() & ~F.isnan(t) & (t != MISSING)).select("postal_code", "date", t.alias("last_day"))
    by_day = Window.partitionBy("postal_code").orderBy(F.unix_date("date"))
    back = {f"mean_{n}": F.avg("last_day").over(by_day.rangeBetween(1 - n, 0)) for n in (3, 7, 30)}
    so_far = F.avg("last_day").over(by_day.rangeBetween(Window.unboundedPreceding, 0))
    following = F.when(F.lead("date").over(by_day) == F.date_add("date", 1), F.lead("last_day").over(by_day))
    angle = F.dayofyear("date") * F.lit(2 * math.pi / 365.25)
    rows = known.withColumns({**back, "mean_so_far": so_far, "actual_temperature": following, "season_sin": F.sin(angle), "season_cos": F.cos(angle)})
    return rows.withColumn("date", F.date_add("date", 1))


def forecast_temperature(rows: DataFrame, first: dt.date) -> DataFrame:
    """Forecasts for the rows dated from `first` on, by a linear regression that learns from those dated earlier only.

    Adds predicted_temperature to the rows; without anything to learn from, it repeats the day before.
    """
    learn = rows.filter((F.col("date") < F.lit(first)) & F.col("actual_temperature").isNotNull())
    wanted = rows.filter(F.col("date") >= F.lit(first))
    if learn.isEmpty():
        return wanted.withColumn("predicted_temperature", F.col("last_day"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(labelCol="actual_temperature", predictionCol="predicted_temperature", solver="normal", regParam=0.01)
    return regression.fit(assemble.transform(learn)).transform(assemble.transform(wanted)).drop("features")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: days with a known temperature, the mean absolute error of the forecast, and that of repeating the day before."""
    known = forecasts.filter(F.col("actual_temperature").isNotNull())
    miss = lambda column: F.avg(F.abs(F.col(column) - F.col("actual_temperature")))
    return known.agg(F.count(F.lit(1)).alias("days"), miss("predicted_temperature").alias("forecast_error"), miss("last_day").alias("repeating_error"))
