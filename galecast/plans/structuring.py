"""Named jobs that structure condition phrases with a caller-supplied model.

Every job takes the model as an argument (an offline keyword stand-in by default) and sends each distinct
input once.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.text import EVENT_CLASSES, WEATHER_CATEGORIES
from galecast.models import KeywordModel
from galecast.operators import inference
from galecast.operators.typing import typed_columns
from galecast.plans.weather import raw_weather
from galecast.tables.snapshots import SnapshotTable
from galecast.workspace import new_run_dir

WEATHER_FIELDS = ("precipitation_type", "sky_condition", "solar_intensity")
EVENT_FIELDS = ("recommended_clothing", "outdoor_risk", "best_activity")
FLIGHT_FIELDS = ("suitability", "reason")
ADVICE_FIELDS = ("recommendation", "risk_level")

DEFAULT_MODEL = KeywordModel()


def phrases(spark: SparkSession, data_dir: str, column: str = "phrase_long") -> DataFrame:
    """One typed phrase column of the landed weather rows."""
    return typed_columns(raw_weather(spark, data_dir), [column])


def classify_conditions(spark: SparkSession, data_dir: str, model=DEFAULT_MODEL, store_path: str | None = None) -> DataFrame:
    """One weather category per distinct long phrase; labels are stored so no phrase is sent twice.

    Pass `store_path` to keep the labels between runs (for one model): later runs send only phrases the
    store has never seen. Without it the store lives in this run's folder.
    """
    if store_path:
        store = SnapshotTable(spark, store_path)
    else:
        store = SnapshotTable(spark, f"{new_run_dir(spark, 'classify_conditions')}/condition_labels", new=True)
    out = inference.classify_text(phrases(spark, data_dir), "phrase_long", WEATHER_CATEGORIES, model, store)
    return out.select(F.col("input").alias("phrase_long"), F.col("label").alias("weather_category"), "error")


def event_suitability(spark: SparkSession, data_dir: str, model=DEFAULT_MODEL) -> DataFrame:
    """One outdoor-event class per distinct long phrase, chosen by the model."""
    out = inference.classify_text(phrases(spark, data_dir), "phrase_long", EVENT_CLASSES, model)
    return out.select(F.col("input").alias("phrase_long"), F.col("label").alias("event_class"), "error")


def extract_condition_fields(spark: SparkSession, data_dir: str, model=DEFAULT_MODEL) -> DataFrame:
    """Precipitation type, sky condition and solar intensity per distinct long phrase."""
    out = inference.extract_fields(phrases(spark, data_dir), "phrase_long", WEATHER_FIELDS, model)
    return out.select(F.col("input").alias("phrase_long"), *WEATHER_FIELDS, "error")


def event_fields(spark: SparkSession, data_dir: str, model=DEFAULT_MODEL) -> DataFrame:
    """Recommended clothing, outdoor risk and best activity per distinct long phrase."""
    out = inference.extract_fields(phrases(spark, data_dir), "phrase_long", EVENT_FIELDS, model)
    return out.select(F.col("input").alias("phrase_long"), *EVENT_FIELDS, "error")


def condition_prompt(phrase):
    """The free-form prompt built from a condition phrase."""
    return F.concat(F.lit("Describe in one sentence what this weather means for a delivery driver: "), phrase)


def generate_condition_text(spark: SparkSession, data_dir: str, model=DEFAULT_MODEL) -> DataFrame:
    """A free-text reply to a prompt built from each distinct long phrase."""
    prompts = phrases(spark, data_dir).filter(F.col("phrase_long").isNotNull()).select(
        "phrase_long", condition_prompt(F.col("phrase_long")).alias("input")
    ).distinct()
    replies = inference.generate_distinct(prompts.select("input").distinct(), model)
    return inference.with_replies(prompts, replies).select("phrase_long", F.col("input").alias("prompt"), "reply", "error")


FLIGHT_PROMPT = (
    "Is this weather suitable for a small-aircraft flight? Weather: {phrase}\n"
    "Answer as one JSON object with string members: suitability, reason"
)
ADVICE_PROMPT = (
    "Advise on an outdoor wedding. Conditions: {phrase}; mean temperature {temperature:.1f} F; "
    "mean wind {wind:.1f} mph.\nAnswer as one JSON object with string members: recommendation, risk_level"
)


def flight_prompt_text(phrase):
    """The flight-suitability prompt for one phrase (None: no call)."""
    return None if phrase is None else FLIGHT_PROMPT.format(phrase=phrase)


def advice_prompt_text(phrase, temperature, wind):
    """The wedding-advice prompt for one row; None when any value is missing, so no prompt says 'null'."""
    if phrase is None or any(value is None or math.isnan(value) for value in (temperature, wind)):
        return None
    tenths = [Decimal(repr(float(value))).quantize(Decimal("0.1"), ROUND_HALF_UP) for value in (temperature, wind)]
    return ADVICE_PROMPT.format(phrase=phrase, temperature=tenths[0], wind=tenths[1])


def flight_suitability(spark: SparkSession, data_dir: str, model=DEFAULT_MODEL) -> DataFrame:
    """Schema-checked flight suitability per distinct short phrase; also registered as a SQL function."""
    inference.register_structured_function(spark, "flight_suitability", flight_prompt_text, FLIGHT_FIELDS, model)
    distinct = phrases(spark, data_dir, "phrase_short").filter(F.col("phrase_short").isNotNull()).distinct()
    prompt = F.concat(
        F.lit("Is this weather suitable for a small-aircraft flight? Weather: "),
        F.col("phrase_short"),
        F.lit("\nAnswer as one JSON object with string members: suitability, reason"),
    )
    prompts = distinct.select("phrase_short", prompt.alias("input"))
    replies = inference.generate_structured(prompts.select("input").distinct(), FLIGHT_FIELDS, model)
    return inference.with_replies(prompts, replies).select("phrase_short", *FLIGHT_FIELDS, "error")


def event_recommendations(spark: SparkSession, data_dir: str, model=DEFAULT_MODEL) -> DataFrame:
    """Wedding advice per distinct (phrase, temperature, wind); rows with a missing value are not sent."""
    inference.register_structured_function(spark, "event_advisor", advice_prompt_text, ADVICE_FIELDS, model)
    rows = typed_columns(raw_weather(spark, data_dir), ["phrase_long", "temperature_avg", "wind_speed_avg"]).distinct()
    complete = F.col("phrase_long").isNotNull() & F.col("temperature_avg").isNotNull() & F.col("wind_speed_avg").isNotNull()
    prompt = F.when(
        complete,
        F.concat(
            F.lit("Advise on an outdoor wedding. Conditions: "),
            F.col("phrase_long"),
            F.lit("; mean temperature "),
            F.format_string("%.1f", "temperature_avg"),
            F.lit(" F; mean wind "),
            F.format_string("%.1f", "wind_speed_avg"),
            F.lit(" mph.\nAnswer as one JSON object with string members: recommendation, risk_level"),
        ),
    )
    prompted = rows.withColumn("input", prompt)
    replies = inference.generate_structured(prompted.filter(complete).select("input").distinct(), ADVICE_FIELDS, model)
    return inference.with_replies(prompted, replies, "left").select(
        "phrase_long", "temperature_avg", "wind_speed_avg", *ADVICE_FIELDS, "error"
    )
