"""Evaluation jobs against DuckDB, and the inference jobs' guarantees checked with a fake model."""

from __future__ import annotations

import json

import pytest

from galecast.functions.text import WEATHER_CATEGORIES
from galecast.operators import inference
from galecast.plans import evaluation, evaluation_sql, structuring
from tests.conftest import assert_same_rows

CASES = [
    (evaluation.benchmark_set, evaluation_sql.BENCHMARK_SET_SQL),
    (evaluation.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS_SQL),
    (evaluation.accuracy_gate, evaluation_sql.ACCURACY_GATE_SQL),
    (evaluation.judge_verdicts, evaluation_sql.JUDGE_VERDICTS_SQL),
    (evaluation.agreement_over_time, evaluation_sql.AGREEMENT_OVER_TIME_SQL),
    (evaluation.parse_model_replies, evaluation_sql.PARSE_MODEL_REPLIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, test_data, job, sql, folder):
    data_dir = f"{test_data}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_gate_raises_below_threshold(spark, test_data):
    with pytest.raises(Exception, match="below"):
        evaluation.accuracy_gate(spark, f"{test_data}/odd", threshold=0.999, on_fail="raise")


class CountingModel:
    """Fake model for the tests: counts calls and fails on chosen inputs."""

    def __init__(self, counter, fail_on=(), bad_label_on=()):
        self.counter = counter
        self.fail_on = set(fail_on)
        self.bad_label_on = set(bad_label_on)

    def classify(self, texts, labels):
        self.counter.add(len(texts))
        if self.fail_on & set(texts):
            raise RuntimeError("model unavailable")
        return ["Sunny-ish" if t in self.bad_label_on else labels[len(t) % len(labels)] for t in texts]

    def generate(self, prompts):
        self.counter.add(len(prompts))
        out = []
        for p in prompts:
            if p in self.fail_on:
                raise RuntimeError("timeout")
            out.append("not json" if p in self.bad_label_on else json.dumps({"suitability": "ok", "reason": p[:5]}))
        return out


def test_classify_sends_each_distinct_text_once_and_isolates_failures(spark):
    # Made-up condition phrases for the test, with repeats, an empty text and a null.
    texts = ["Rain", "Rain", "", "Snow", None, "Hail", "Fog", "Fog", "Odd"]
    df = spark.createDataFrame([(t,) for t in texts], "phrase string").repartition(3)
    counter = spark.sparkContext.accumulator(0)
    model = CountingModel(counter, fail_on={"Hail"}, bad_label_on={"Odd"})
    rows = {r["input"]: (r["label"], r["error"]) for r in inference.classify_text(df, "phrase", WEATHER_CATEGORIES, model).collect()}
    assert set(rows) == {"Rain", "", "Snow", "Hail", "Fog", "Odd"}
    assert rows["Hail"][0] is None and "unavailable" in rows["Hail"][1]
    assert rows["Odd"][0] is None and rows["Odd"][1]
    assert rows["Rain"][0] in WEATHER_CATEGORIES and rows["Rain"][1] is None
    assert rows[""][0] in WEATHER_CATEGORIES
    assert counter.value == 6, "a failure costs no text a second call"


def test_a_model_that_reports_errors_gets_whole_batches(spark):
    calls = spark.sparkContext.accumulator(0)

    class Reporting:
        reports_errors = True

        def classify(self, texts, labels):
            calls.add(1)
            return [ValueError("too long") if t == "b" else labels[0] for t in texts]

    texts = spark.createDataFrame([("a",), ("b",), ("c",)], "t string").coalesce(1)
    rows = {r["input"]: r["error"] for r in inference.classify_distinct(texts.withColumnRenamed("t", "input"), WEATHER_CATEGORIES, Reporting()).collect()}
    assert rows == {"a": None, "b": "ValueError: too long", "c": None} and calls.value == 1


def test_structured_replies_are_checked(spark):
    df = spark.createDataFrame([("p1",), ("bad",), ("boom",)], "input string")
    counter = spark.sparkContext.accumulator(0)
    model = CountingModel(counter, fail_on={"boom"}, bad_label_on={"bad"})
    rows = {r["input"]: r for r in inference.generate_structured(df, ["suitability", "reason"], model).collect()}
    assert rows["p1"]["suitability"] == "ok" and rows["p1"]["error"] is None
    assert rows["bad"]["suitability"] is None and "not JSON" in rows["bad"]["error"]
    assert rows["boom"]["reason"] is None and "timeout" in rows["boom"]["error"]


def test_structuring_jobs_shapes(spark, test_data):
    data_dir = f"{test_data}/odd"
    out = structuring.classify_conditions(spark, data_dir)
    assert out.columns == ["phrase_long", "weather_category", "error"]
    n = out.count()
    assert n == out.select("phrase_long").distinct().count()
    assert out.filter("weather_category IS NULL").count() == 0
    rec = structuring.event_recommendations(spark, data_dir)
    nulls = rec.filter("phrase_long IS NULL OR temperature_avg IS NULL OR wind_speed_avg IS NULL")
    assert nulls.filter("recommendation IS NOT NULL OR error IS NOT NULL").count() == 0
    job = structuring.flight_suitability(spark, data_dir).filter("phrase_short = 'Sunny'").collect()
    same = spark.sql("SELECT flight_suitability('Sunny') AS r").collect()[0]["r"]
    if job:
        assert (same["suitability"], same["reason"]) == (job[0]["suitability"], job[0]["reason"])


def test_replies_are_joined_without_a_broadcast(spark, tmp_path):
    rows = [("Sunny", "57.12", "3.0"), ("Sunny", "57.14", "3.0"), ("Rain", None, "3.0"), ("Rain", "40", "x")]
    spark.createDataFrame(rows, "phrase_long string, temperature_avg string, wind_speed_avg string").write.parquet(f"{tmp_path}/postal_daily_raw.parquet")
    advice = structuring.event_recommendations(spark, str(tmp_path))
    assert "Broadcast" not in advice._jdf.queryExecution().executedPlan().toString()
    got = {(r.phrase_long, r.temperature_avg, r.wind_speed_avg): r.risk_level for r in advice.collect()}
    assert got == {("Sunny", 57.12, 3.0): "low", ("Sunny", 57.14, 3.0): "low", ("Rain", None, 3.0): None, ("Rain", 40.0, None): None}


def test_classify_conditions_reuses_a_persistent_store(spark, test_data, tmp_path):
    counter = spark.sparkContext.accumulator(0)
    model = CountingModel(counter)
    store = str(tmp_path / "labels")
    first = structuring.classify_conditions(spark, f"{test_data}/sf0.001", model, store_path=store).count()
    sent = counter.value
    assert sent == first
    again = structuring.classify_conditions(spark, f"{test_data}/sf0.001", model, store_path=store).count()
    assert again == first and counter.value == sent


def test_classify_job_gives_the_models_labels(spark, test_data):
    from galecast.functions.text import EVENT_CLASSES
    from galecast.models import KeywordModel

    phrases = structuring.phrases(spark, f"{test_data}/odd").filter("phrase_long IS NOT NULL").distinct()
    texts = [r["phrase_long"] for r in phrases.collect()]
    model = KeywordModel()
    for labels in (list(WEATHER_CATEGORIES), list(EVENT_CLASSES)):
        answers = {r["input"]: r["label"] for r in inference.classify_text(phrases, "phrase_long", labels, model).collect()}
        assert answers == dict(zip(texts, model.classify(texts, labels)))


def test_extract_job_gives_the_models_fields(spark, test_data):
    from galecast.models import KeywordModel
    from galecast.plans.structuring import EVENT_FIELDS, WEATHER_FIELDS

    phrases = structuring.phrases(spark, f"{test_data}/odd").filter("phrase_long IS NOT NULL").distinct()
    texts = [r["phrase_long"] for r in phrases.collect()]
    model = KeywordModel()
    for fields in (list(WEATHER_FIELDS), list(EVENT_FIELDS)):
        rows = inference.extract_fields(phrases, "phrase_long", fields, model).collect()
        answers = {r["input"]: {f: r[f] for f in fields} for r in rows}
        assert answers == dict(zip(texts, model.extract(texts, fields)))
