"""Learning jobs: held-out accuracy of the phrase classifier and the shape of the day clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from galecast.operators import learning
from galecast.plans import learning as plans
from galecast.workspace import read_input


def test_classifier_meets_quality_bar_on_largest_labels(spark, test_data):
    labelled = learning.labelled_phrases(read_input(spark, f"{test_data}/sf0.1", "condition_labels"))
    held = F.col("label_id") % 5 == 0
    model = learning.train_classifier(labelled.filter(~held))
    assert learning.held_out_accuracy(model, labelled.filter(held)) >= 0.85


def test_prediction_ignores_case_and_padding(spark, test_data):
    labelled = learning.labelled_phrases(read_input(spark, f"{test_data}/sf0.01", "condition_labels"))
    model = learning.train_classifier(labelled)
    texts = spark.createDataFrame([("Heavy rain and wind",), ("  HEAVY RAIN and   wind ",)], "phrase_long string")
    out = learning.predict_categories(model, texts.withColumn("text", learning.normalised_text(F.col("phrase_long"))))
    preds = [r["predicted_category"] for r in out.collect()]
    assert preds[0] == preds[1]


def test_classifier_job_labels_every_distinct_phrase(spark, test_data):
    out = plans.train_condition_classifier(spark, f"{test_data}/odd")
    assert out.count() == out.select("phrase_long").distinct().count()
    assert {r[0] for r in out.select("predicted_category").distinct().collect()} <= {"Clear", "Cloudy", "Precipitation", "Severe"}


def test_kmeans_assigns_every_complete_day(spark, test_data):
    out = plans.condition_kmeans(spark, f"{test_data}/sf0.01", k=4)
    assert {r[0] for r in out.select("cluster").distinct().collect()} <= {0, 1, 2, 3}
    assert out.filter("temperature_avg IS NULL OR wind_speed_avg IS NULL").count() == 0
    means = sorted(r[0] for r in out.groupBy("cluster").agg(F.avg("temperature_avg")).select("avg(temperature_avg)").collect())
    assert len(means) == 4 and means[-1] - means[0] > 8


def test_kmeans_leaves_out_missing_readings(spark):
    rows = [(float(10 * (i % 2) + i / 10), 50.0, 5.0, 10.0) for i in range(20)] + [(-999.0, 50.0, 5.0, 10.0)]
    days = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in learning.WEATHER_FEATURES))
    clustered, _ = learning.kmeans_days(days, k=2)
    assert clustered.count() == 20
    assert clustered.where("temperature_avg = -999").count() == 0
