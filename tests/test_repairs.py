"""Edge cases of clusters, dates, replies, prompts, workbooks and replayed micro-batches."""

import datetime as dt

from pyspark.sql import functions as F

from galecast.functions.parsing import parse_date
from galecast.operators.components import connected_components
from galecast.operators.evaluation import parse_model_replies
from galecast.operators.learning import labelled_phrases
from galecast.plans import learning as learning_plans
from galecast.plans import streams
from galecast.plans.structuring import advice_prompt_text
from galecast.streaming.jobs import _idempotent_batch_writer, read_batch_updates
from galecast.tables.merge import export_csv, read_exported_csv


def test_a_long_chain_is_one_component(spark):
    order = ["n001", *(f"n{k:03d}" for k in range(300, 1, -1))]
    links = spark.createDataFrame(list(zip(order, order[1:])) + [("x", "x"), (None, "y")], "src string, dst string")
    rows = connected_components(links).collect()
    assert len(rows) == 300 and {r.component for r in rows} == {"n001"}


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    texts = spark.createDataFrame([("2023-04-20",), ("2023-04-20\n",)], "t string")
    assert [r[0] for r in texts.select(parse_date(F.col("t"))).collect()] == [dt.date(2023, 4, 20), None]


def test_replies_with_anything_beside_the_object_are_malformed(spark):
    good = '{"suitability": "yes", "reason": "calm"}'
    replies = [good, f"  {good}\n", f"{good} Hope this helps", f"{good},{good}", f"[{good}]", "{}", None, "", "{} ]"]
    runs = spark.createDataFrame([(k, "flight_suitability", r) for k, r in enumerate(replies)], "prediction_id long, task string, reply_text string")
    status = [r.status for r in parse_model_replies(runs).orderBy("prediction_id").collect()]
    assert status == ["ok", "ok", "malformed", "malformed", "malformed", "empty", "missing", "malformed", "malformed"]


def test_advice_prompt_rounds_like_the_job_and_skips_missing_values(spark):
    shown = spark.range(1).select(F.format_string("%.1f", F.lit(70.25))).first()[0]
    assert f"temperature {shown} F" in advice_prompt_text("Sunny", 70.25, 3.0)
    assert advice_prompt_text("Sunny", float("nan"), 3.0) is None


def test_a_half_written_attempt_is_not_read(spark, tmp_path):
    path = f"{tmp_path}/updates"
    batch = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    partial = batch.limit(1).withColumn("batch_id", F.lit(0).cast("bigint")).withColumn("attempt", F.lit("0"))
    partial.write.partitionBy("batch_id", "attempt").parquet(path)
    for _ in range(2):
        _idempotent_batch_writer(path)(batch, 0)
    assert sorted(r.v for r in read_batch_updates(spark, path).collect()) == [1, 2, 3]


def test_streams_over_empty_tables_give_no_rows(spark, sf_tiny, tmp_path):
    for name in ("postal_daily_raw", "delivery_raw"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_postal_daily_ingest, streams.stream_daily_kpis, streams.stream_delivery_status):
        assert job(spark, str(tmp_path)).count() == 0
    assert learning_plans.condition_kmeans(spark, str(tmp_path)).count() == 0


def test_labels_count_when_trimmed_text_names_them(spark):
    given = ["Clear", " cLEAR\n", "Clear.", "C.l.e.a.r", "Unsure", None]
    labels = spark.createDataFrame([(k, "sunny", c) for k, c in enumerate(given)], "label_id long, phrase_long string, category string")
    assert [(r.label_id, r.category) for r in labelled_phrases(labels).collect()] == [(0, "Clear"), (1, "Clear")]


def test_exported_csv_keeps_empty_texts(spark, tmp_path):
    rows = [("", 1.5), (None, None), ('a,"b"\nc', 0.1 + 0.2), (" x ", -0.0)]
    export_csv(spark.createDataFrame(rows, "t string, d double"), f"{tmp_path}/out")
    back = read_exported_csv(spark, f"{tmp_path}/out", spark.createDataFrame([], "t string, d double").schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
