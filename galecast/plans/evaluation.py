"""Named evaluation jobs over the logged model runs and the hand labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.text import normalise_label
from galecast.models import KeywordModel
from galecast.operators import evaluation, inference
from galecast.tables.named import replace_table
from galecast.workspace import read_input

# Accuracy a prompt version must reach before its classifications are trusted.
DEFAULT_ACCURACY_THRESHOLD = 0.8


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged model calls."""
    return read_input(spark, data_dir, "model_runs")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand labels of condition phrases."""
    return read_input(spark, data_dir, "condition_labels")


def benchmark_set(spark: SparkSession, data_dir: str, table: str = "benchmark_set") -> DataFrame:
    """Replace the ground-truth table with 100 hand-labelled phrases chosen by a fixed hash order."""
    return replace_table(evaluation.benchmark_set(labels(spark, data_dir)), table)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of logged classifications per prompt version and label."""
    pairs = evaluation.labelled_predictions(runs(spark, data_dir), labels(spark, data_dir))
    return evaluation.classification_metrics(pairs)


def judge_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged judge answers on classification calls, normalised to Correct, Incorrect or null."""
    return evaluation.judge_verdicts(runs(spark, data_dir))


def agreement_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of classifications the judge accepts, per run date and prompt version."""
    return evaluation.agreement_over_time(evaluation.judge_verdicts(runs(spark, data_dir)))


def accuracy_gate(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_ACCURACY_THRESHOLD, on_fail: str = "alert") -> DataFrame:
    """Each prompt version's accuracy against a threshold; failing versions raise or alert."""
    return evaluation.accuracy_gate(classification_metrics(spark, data_dir), threshold, on_fail)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed members of logged structured replies, with a status telling malformed from empty."""
    return evaluation.parse_model_replies(runs(spark, data_dir))


def judge_predictions(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """A second model's verdict on each logged classification; any answer but Correct or Incorrect is null."""
    model = model or KeywordModel()
    calls = runs(spark, data_dir).filter((F.col("task") == "classify") & F.col("predicted").isNotNull())
    prompted = calls.select("prediction_id", evaluation.judge_prompt(F.col("input_text"), F.col("predicted")).alias("input"))
    replies = inference.generate_distinct(prompted.select("input").distinct(), model)
    verdict = F.when(F.col("reply").isin(*evaluation.VERDICTS), F.col("reply"))
    return inference.with_replies(prompted, replies, "left").select("prediction_id", verdict.alias("judge_verdict"))


def compare_prompt_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each newer prompt version got newly right and newly wrong on the same labelled phrases."""
    pairs = evaluation.labelled_predictions(runs(spark, data_dir), labels(spark, data_dir), ["run_date", "prediction_id"])
    return evaluation.compare_versions(pairs)


def judge_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the judge model agrees with the hand labels, by run date and prompt version."""
    verdict = normalise_label("judge_reply", evaluation.VERDICTS).alias("judge_verdict")
    return evaluation.judge_agreement(evaluation.labelled_predictions(runs(spark, data_dir), labels(spark, data_dir), ["run_date", verdict]))


def model_endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model endpoints behind the batch calls compare in failures, unusable answers, waiting time and accuracy."""
    return evaluation.endpoint_report(runs(spark, data_dir), labels(spark, data_dir))
