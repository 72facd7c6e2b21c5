"""Complete daily temperatures: estimates for days without a reading from other days and nearby places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators.forecast import MISSING
from galecast.operators.proximity import grid_keys, grid_probes

#: How far around a place its neighbours' weather counts.
NEIGHBOURS_M = 50_000.0
#: Days before and after, of which the nearest that have any reading give the usual temperature of a day.
SPANS = (3, 30, 400)


def complete_days(latest: DataFrame) -> DataFrame:
    """One row per postal code and calendar date from its first to its last, with the day's reading or null."""
    t = F.col("temperature_avg")
    readings = latest.select("postal_code", "date", F.when(~F.isnan(t) & (t != MISSING), t).alias("observed_temperature"))
    spans = latest.groupBy("postal_code").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return spans.select("postal_code", F.explode(F.sequence("first", "last")).alias("date")).join(readings, ["postal_code", "date"], "left")


def usual_temperatures(days: DataFrame) -> DataFrame:
    """Adds `usual`, the mean reading of the days around without the day itself, and `earlier`, the latest reading before it."""
    by_day = Window.partitionBy("postal_code").orderBy(F.unix_date("date"))
    t = F.col("observed_temperature")

    def around(n: int):
        sides = [by_day.rangeBetween(-n, -1), by_day.rangeBetween(1, n)]
        total, count = (sum(F.coalesce(f(t).over(side), F.lit(0)) for side in sides) for f in (F.sum, F.count))
        return F.try_divide(total, count)

    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumns({"usual": F.coalesce(*[around(n) for n in SPANS]), "earlier": F.last(t, ignorenulls=True).over(before)})


def estimate_temperatures(days: DataFrame, points: DataFrame) -> DataFrame:
    """Adds estimated_temperature to every day, made without the place's own reading of that day.

    Reads the rows of `usual_temperatures` from a stored table or checkpoint. The estimate is the usual temperature of the
    days around, moved by how far nearby places differ from theirs on the day; fewer places move it less. Places without
    other readings take the mean of their neighbours that day, else of all readings. Neighbours are added up by grid cell
    first, so no place meets the single days of others. Sums are exact decimals, so taking a day's own part out of them
    leaves no trace of it.
    """
    exact = lambda c: F.col(c).try_cast("decimal(20,6)")
    rows = days.withColumns({"_t": exact("observed_temperature"), "_off": (exact("observed_temperature") - exact("usual")).try_cast("decimal(20,6)")})
    parts = {"_t": "t", "_off": "off"}
    sums = [f(c).alias(f"{name}_{kind}") for c, name in parts.items() for kind, f in (("sum", F.sum), ("n", F.count))]
    cells = rows.join(grid_keys(points, NEIGHBOURS_M), "postal_code").groupBy("_band", "_cell", "date").agg(*sums)
    reached = grid_probes(points, NEIGHBOURS_M).select("postal_code", "_band", "_cell")
    near = days.select("postal_code", "date").join(reached, "postal_code").join(cells, ["_band", "_cell", "date"])
    near = near.groupBy("postal_code", "date").agg(*[F.sum(f"{name}_{kind}").alias(f"{name}_{kind}") for name in parts.values() for kind in ("sum", "n")])
    joined = rows.join(near, ["postal_code", "date"], "left")

    def without_own(total, count, own):
        """Sum and number of the other values."""
        return (total - F.coalesce(F.col(own), F.lit(0))).cast("double"), count - F.col(own).isNotNull().cast("int")

    all_sum, all_n = rows.agg(F.sum("_t"), F.count("_t")).first()
    off_sum, off_n = without_own(F.col("off_sum"), F.col("off_n"), "_off")
    day_sum, day_n = without_own(F.col("t_sum"), F.col("t_n"), "_t")
    rest_sum, rest_n = without_own(F.lit(all_sum).cast("decimal(38,6)"), F.lit(all_n), "_t")
    estimate = F.coalesce(F.col("usual") + F.coalesce(off_sum / (off_n + 1), F.lit(0.0)), F.try_divide(day_sum, day_n), F.try_divide(rest_sum, rest_n))
    return joined.select(*days.columns, estimate.alias("estimated_temperature"))


def completion_errors(estimated: DataFrame) -> DataFrame:
    """One row: days with a reading and an earlier one, the mean absolute error of the estimates, and that of repeating the earlier one."""
    miss = lambda column: F.avg(F.abs(F.col(column) - F.col("observed_temperature")))
    known = estimated.filter(F.col("observed_temperature").isNotNull() & F.col("earlier").isNotNull())
    return known.agg(F.count(F.lit(1)).alias("days"), miss("estimated_temperature").alias("estimate_error"), miss("earlier").alias("repeating_error"))
