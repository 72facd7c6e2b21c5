"""Latest versions per key and per-postal-code daily series.

Latest-per-key is a `max` over a struct whose leading fields are the ordering columns: Spark aggregates it
partially on the map side, so even a key that holds a third of all versions never gathers in one task.
Windows over a postal code's days hold at most one row per calendar day of that code, a bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.functions.parsing import quote_name
from galecast.functions.text import to_celsius


def latest_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the row with the largest `order_cols` (compared in order).

    Rows tied on every ordering column are expected to be copies; the remaining columns break any
    residual tie deterministically. Spark plans this as a sort-based aggregation (struct buffers do not
    fit hash-aggregate buffers) that still combines rows map-side before the shuffle.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = "struct(" + ", ".join(quote_name(c) for c in order_cols + rest) + ")"
    picked = df.groupBy(*keys).agg(F.expr(f"max({packed})").alias("_latest"))
    return picked.selectExpr(
        *[quote_name(c) if c in keys else f"_latest.{quote_name(c)} AS {quote_name(c)}" for c in df.columns]
    )


def with_key(df: DataFrame, keys) -> DataFrame:
    """Rows with every key column present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def row_digest_sql(columns) -> list[str]:
    """SQL texts of two 64-bit numbers that together tell rows apart; null differs from every value."""
    cells = ", ".join(f"{quote_name(c)}, {quote_name(c)} IS NULL" for c in columns)
    return [f"xxhash64({seed}, {cells})" for seed in (1, 2)]


def duplicate_observations(keyed: DataFrame) -> DataFrame:
    """Postal-code days with more than one row: rows, files, and whether any source column differs.

    Reads postal_code, date, source_file and the two numbers of `row_digest_sql` as digest_a and digest_b. Versions
    differ when the smallest and largest digest do, so only numbers are shuffled, not whole rows.
    """
    ends = [f(c).alias(f"_{name}_{c}") for c in ("digest_a", "digest_b") for name, f in (("lo", F.min), ("hi", F.max))]
    return (
        with_key(keyed, ["postal_code", "date"])
        .groupBy("postal_code", "date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("source_file").alias("file_count"), *ends)
        .filter(F.col("row_count") > 1)
        .selectExpr(
            "postal_code", "date", "row_count", "file_count",
            "_lo_digest_a <> _hi_digest_a OR _lo_digest_b <> _hi_digest_b AS conflicting",
        )
    )


def _by_code_and_day():
    return Window.partitionBy("postal_code").orderBy(F.unix_date("date"))


def rolling_mean_7d(latest: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean temperature and its value count per postal code and day."""
    w = _by_code_and_day().rangeBetween(-6, 0)
    values = F.count("temperature_avg").over(w)
    return latest.select(
        "postal_code",
        "date",
        "temperature_avg",
        F.when(values > 0, F.avg("temperature_avg").over(w)).alias("avg_7d"),
        values.alias("values_7d"),
    )


def heat_wave_runs(latest: DataFrame, threshold_c: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least `min_days` consecutive hot calendar days per postal code.

    Hot days of a run have consecutive dates, so date minus the day's rank within the code is constant
    along a run (gaps and islands); a missing or cool day starts a new run.
    """
    t = F.col("temperature_avg")
    hot = latest.filter(t.isNotNull() & ~F.isnan(t) & (to_celsius(t) > F.lit(threshold_c)))
    island = F.unix_date("date") - F.row_number().over(_by_code_and_day())
    return (
        hot.withColumn("_island", island)
        .groupBy("postal_code", "_island")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("days"),
            F.max(to_celsius("temperature_max")).alias("peak_c"),
        )
        .filter(F.col("days") >= min_days)
        .drop("_island")
    )


def temperature_anomalies(latest: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Days whose mean temperature is more than `z_limit` sample standard deviations from the code's mean."""
    valued = latest.filter(F.col("temperature_avg").isNotNull())
    w = Window.partitionBy("postal_code")
    stats = valued.select(
        "postal_code",
        "date",
        "temperature_avg",
        F.avg("temperature_avg").over(w).alias("mean_temperature"),
        F.stddev_samp("temperature_avg").over(w).alias("stddev_temperature"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    z = (F.col("temperature_avg") - F.col("mean_temperature")) / F.col("stddev_temperature")
    return (
        stats.filter((F.col("_n") >= 2) & (F.col("stddev_temperature") > 0))
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > F.lit(z_limit))
        .drop("_n")
    )


def condition_transitions(latest: DataFrame) -> DataFrame:
    """How often one day's short condition is followed by the next calendar day's, with its share."""
    w = _by_code_and_day()
    nxt = latest.select(
        "date",
        F.col("phrase_short").alias("from_condition"),
        F.lead("date").over(w).alias("_next_date"),
        F.lead("phrase_short").over(w).alias("to_condition"),
    )
    pairs = nxt.filter(
        (F.col("_next_date") == F.date_add("date", 1))
        & F.col("from_condition").isNotNull()
        & F.col("to_condition").isNotNull()
    )
    counts = pairs.groupBy("from_condition", "to_condition").agg(F.count(F.lit(1)).alias("transitions"))
    total = F.sum("transitions").over(Window.partitionBy("from_condition"))
    return counts.withColumn("share", F.col("transitions") / total)


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, spread_col: str, buckets: int = 32) -> DataFrame:
    """The first `k` rows of each group under a total order, in two bounded stages.

    Rows are first ranked within (group, hash bucket of `spread_col`) and cut to k, so no task ever
    ranks a whole large group; the surviving k x buckets candidates per group are ranked once more.
    """
    bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
    first = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
    pre = df.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") <= k).drop("_rn")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return pre.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def top_wet_postal_codes(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k postal codes with the largest total rain in each calendar month; ties to the smaller code.

    Rain is added up in decimals, so that equal totals are equal whatever the order of the days.
    """
    totals = (
        latest.filter(F.col("rain_lwe_total").isNotNull() & F.col("date").isNotNull())
        .groupBy(F.to_date(F.date_trunc("month", "date")).alias("month_start"), "postal_code")
        .agg(F.sum(F.col("rain_lwe_total").try_cast("decimal(38,9)")).cast("double").alias("rain_total"))
    )
    ranked = top_k_per_group(
        totals, ["month_start"], [F.col("rain_total").desc(), F.col("postal_code").asc()], k, "postal_code"
    )
    return ranked.select("month_start", F.col("rank").cast("int").alias("rank"), "postal_code", "rain_total")
