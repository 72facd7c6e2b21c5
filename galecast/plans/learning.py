"""Named learning jobs: a condition classifier trained on hand labels, and clusters of weather days."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.operators import learning
from galecast.operators.typing import typed_columns
from galecast.plans.series import latest_weather
from galecast.plans.weather import raw_weather
from galecast.tables.snapshots import overwrite_table
from galecast.workspace import new_run_dir, read_input

log = logging.getLogger(__name__)

# Labelled rows whose id falls in this residue class are held out for evaluation.
HOLD_OUT_MODULUS = 5


def train_condition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hand labels (ids not divisible by 5), report held-out accuracy, store the model, and
    label every distinct long phrase of the weather rows."""
    labelled = learning.labelled_phrases(read_input(spark, data_dir, "condition_labels"))
    held_mask = F.col("label_id") % HOLD_OUT_MODULUS == 0
    model = learning.train_classifier(labelled.filter(~held_mask))
    accuracy = learning.held_out_accuracy(model, labelled.filter(held_mask))
    run = new_run_dir(spark, "train_condition_classifier")
    model.write().save(f"{run}/model")
    overwrite_table(
        spark,
        spark.createDataFrame([(accuracy, labelled.filter(held_mask).count())], "held_out_accuracy double, held_out_rows long"),
        f"{run}/evaluation",
        new=True,
    )
    log.info("condition classifier held-out accuracy: %s", accuracy)
    phrases = typed_columns(raw_weather(spark, data_dir), ["phrase_long"]).filter(F.col("phrase_long").isNotNull()).distinct()
    scored = learning.predict_categories(model, phrases.withColumn("text", learning.normalised_text(F.col("phrase_long"))))
    return scored.select("phrase_long", "predicted_category")


def condition_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The latest version of each postal-code day with complete measures, with the k-means cluster of similar days."""
    cols = ["postal_code", "date", *learning.WEATHER_FEATURES]
    clustered, _ = learning.kmeans_days(latest_weather(spark, data_dir, learning.WEATHER_FEATURES), k)
    return clustered.select(*cols, F.col("cluster").cast("int"))
