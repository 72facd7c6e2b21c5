"""Evaluation of model output against hand labels and a judge model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.text import WEATHER_CATEGORIES, normalise_label

VERDICTS = ("Correct", "Incorrect")

log = logging.getLogger(__name__)


class AccuracyBelowThreshold(RuntimeError):
    """Raised by the accuracy gate when a prompt version falls below its threshold."""


def benchmark_set(labels: DataFrame, n: int = 100) -> DataFrame:
    """The `n` validly labelled rows with the smallest MD5 digest of their id: a fixed, repeatable sample."""
    valid = labels.select("label_id", "phrase_long", normalise_label("category").alias("category")).filter(
        F.col("category").isNotNull()
    )
    return valid.orderBy(F.md5(F.col("label_id").cast("string"))).limit(n)


def labelled_predictions(runs: DataFrame, labels: DataFrame, extra=()) -> DataFrame:
    """Classification calls whose label id has a valid hand label, with normalised truth and prediction.

    `extra` names further columns of the calls, or is made of expressions over them.
    """
    truth = labels.select("label_id", normalise_label("category").alias("truth")).filter(F.col("truth").isNotNull())
    calls = runs.filter(F.col("task") == "classify").select(
        "prompt_version", "label_id", normalise_label("predicted").alias("prediction"), *extra
    )
    return calls.join(truth, "label_id")


def classification_metrics(pairs: DataFrame, labels=WEATHER_CATEGORIES) -> DataFrame:
    """Per prompt version and label: support, predictions, true positives, precision, recall, accuracy.

    One aggregation pass computes every count for all labels; the per-label rows are then unpacked.
    """
    aggs = [F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("prediction") == F.col("truth"), 1)).alias("_right")]
    for i, lab in enumerate(labels):
        aggs += [
            F.count(F.when(F.col("truth") == lab, 1)).alias(f"_s{i}"),
            F.count(F.when(F.col("prediction") == lab, 1)).alias(f"_p{i}"),
            F.count(F.when((F.col("truth") == lab) & (F.col("prediction") == lab), 1)).alias(f"_t{i}"),
        ]
    per_version = pairs.groupBy("prompt_version").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(lab).alias("label"),
                F.col(f"_s{i}").alias("support"),
                F.col(f"_p{i}").alias("predicted_count"),
                F.col(f"_t{i}").alias("true_positives"),
            )
            for i, lab in enumerate(labels)
        ]
    )
    out = per_version.select("prompt_version", (F.col("_right") / F.col("_n")).alias("accuracy"), F.inline(rows))
    return out.select(
        "prompt_version",
        "label",
        "support",
        "predicted_count",
        "true_positives",
        F.try_divide(F.col("true_positives").cast("double"), F.col("predicted_count")).alias("precision"),
        F.try_divide(F.col("true_positives").cast("double"), F.col("support")).alias("recall"),
        "accuracy",
    )


def judge_verdicts(runs: DataFrame) -> DataFrame:
    """The logged judge answer on each classification call, normalised to Correct, Incorrect or null."""
    return runs.filter(F.col("task") == "classify").select(
        "prediction_id", "run_date", "prompt_version", normalise_label("judge_reply", VERDICTS).alias("judge_verdict")
    )


def agreement_over_time(verdicts: DataFrame) -> DataFrame:
    """Per run date and prompt version: judged calls, those judged Correct, and their share."""
    return (
        verdicts.filter(F.col("judge_verdict").isNotNull())
        .groupBy("run_date", "prompt_version")
        .agg(F.count(F.lit(1)).alias("judged"), F.count(F.when(F.col("judge_verdict") == "Correct", 1)).alias("agreed"))
        .withColumn("agreement", F.col("agreed") / F.col("judged"))
    )


def accuracy_gate(metrics: DataFrame, threshold: float, on_fail: str = "alert") -> DataFrame:
    """One row per prompt version: accuracy, threshold and whether it passed (equal passes, null fails).

    With on_fail='raise' a failing version stops the run; with 'alert' a warning is logged and the
    rows are returned for the caller's alerting.
    """
    gate = metrics.groupBy("prompt_version").agg(F.first("accuracy").alias("accuracy")).select(
        "prompt_version",
        "accuracy",
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce(F.col("accuracy") >= F.lit(float(threshold)), F.lit(False)).alias("passed"),
    )
    failing = [r["prompt_version"] for r in gate.filter(~F.col("passed")).select("prompt_version").collect()]
    if failing:
        message = f"classification accuracy below {threshold} for prompt versions {sorted(failing)}"
        if on_fail == "raise":
            raise AccuracyBelowThreshold(message)
        log.warning(message)
    return gate


def judge_prompt(text, predicted):
    """The prompt asking a judge model whether a predicted category fits the text."""
    return F.concat(
        F.lit("Judge a weather classification.\nText: "),
        text,
        F.lit("\nPredicted: "),
        predicted,
        F.lit("\nAnswer Correct or Incorrect."),
    )


TASK_MEMBERS = {"flight_suitability": ("suitability", "reason"), "event_advice": ("recommendation", "risk_level")}
REPLY_COLUMNS = ("suitability", "reason", "recommendation", "risk_level")


def parse_model_replies(runs: DataFrame, extra=()) -> DataFrame:
    """Typed members of logged structured replies, telling malformed replies from empty ones.

    status: 'missing' (no reply), 'malformed' (not exactly one JSON object), 'empty' (none of the task's
    members is a JSON string) or 'ok'. A member's column holds its value only when it is a JSON string.
    `extra` names further columns of the calls to keep.
    """
    rows = runs.filter(F.col("task").isin(*TASK_MEMBERS)).select(
        "prediction_id",
        "task",
        "reply_text",
        *extra,
        # The parser stops after the first value; a closing element shows whether anything else followed it.
        F.expr(r"try_parse_json('[' || regexp_replace(reply_text, '^\\s+|\\s+$', '') || ',0]')").alias("_closed"),
    )
    alone = F.expr("try_variant_get(_closed, '$[1]', 'variant') IS NOT NULL AND to_json(try_variant_get(_closed, '$[1]', 'variant')) = '0' AND try_variant_get(_closed, '$[2]', 'variant') IS NULL")
    rows = rows.withColumn("_v", F.when(alone, F.expr("try_variant_get(_closed, '$[0]', 'variant')")))
    is_object = F.expr("_v IS NOT NULL AND schema_of_variant(_v) LIKE 'OBJECT%'")

    def member(name):
        v = f"try_variant_get(_v, '$.{name}', 'variant')"
        return F.expr(f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN CAST({v} AS STRING) END")

    cols = {}
    for name in REPLY_COLUMNS:
        tasks = [t for t, members in TASK_MEMBERS.items() if name in members]
        cols[name] = F.when(is_object & F.col("task").isin(*tasks), member(name))
    any_member = None
    for task, members in TASK_MEMBERS.items():
        has = (F.col("task") == task) & (cols[members[0]].isNotNull() | cols[members[1]].isNotNull())
        any_member = has if any_member is None else any_member | has
    status = (
        F.when(F.col("reply_text").isNull(), F.lit("missing"))
        .when(~is_object, F.lit("malformed"))
        .when(~any_member, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return rows.select("prediction_id", "task", status.alias("status"), *[cols[c].alias(c) for c in REPLY_COLUMNS], *extra)


def right(prediction="prediction", truth="truth"):
    """Whether a normalised prediction equals the truth; an invalid or missing one doesn't."""
    return F.coalesce(F.col(prediction) == F.col(truth), F.lit(False))


def compare_versions(pairs: DataFrame) -> DataFrame:
    """What each newer prompt version got newly right and newly wrong on the phrases both were tried on.

    Reads labelled predictions with run_date and prediction_id. Of a version's repeated calls on a phrase the last one
    counts. The few versions tried on a phrase are gathered in one row and paired there.
    """
    last = pairs.groupBy("label_id", "prompt_version").agg(F.max(F.struct("run_date", "prediction_id", right().alias("right"))).alias("call"))
    tried = last.groupBy("label_id").agg(F.sort_array(F.collect_list(F.struct("prompt_version", "call.right"))).alias("v"))
    couples = F.expr(
        "flatten(transform(v, (old, i) -> transform(slice(v, i + 2, size(v)), new -> named_struct("
        "'old_version', old.prompt_version, 'new_version', new.prompt_version, 'was', old.right, 'now', new.right))))"
    )
    return (
        tried.select(F.inline(couples))
        .groupBy("old_version", "new_version")
        .agg(
            F.count(F.lit(1)).alias("shared"),
            F.count_if(~F.col("was") & F.col("now")).alias("newly_right"),
            F.count_if(F.col("was") & ~F.col("now")).alias("newly_wrong"),
        )
        .withColumn("accuracy_change", (F.col("newly_right") - F.col("newly_wrong")) / F.col("shared"))
    )


def judge_agreement(pairs: DataFrame) -> DataFrame:
    """Per run date and prompt version, how often the judge's verdict and the hand label say the same.

    Reads labelled predictions with run_date and judge_verdict; calls without a verdict are left out.
    """
    accepted = F.col("judge_verdict") == "Correct"
    return (
        pairs.filter(F.col("judge_verdict").isNotNull())
        .groupBy("run_date", "prompt_version")
        .agg(
            F.count(F.lit(1)).alias("judged"),
            F.count_if(accepted == right()).alias("agreed"),
            F.count_if(accepted & ~right()).alias("wrongly_accepted"),
            F.count_if(~accepted & right()).alias("wrongly_rejected"),
        )
        .withColumn("agreement", F.col("agreed") / F.col("judged"))
    )


def endpoint_report(runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model, prompt version and task: calls, failures, unusable answers, texts sent again, waiting times and accuracy.

    A percentile of waiting time is the smallest time that this share of the calls does not exceed. Accuracy counts the
    classifications that have a valid hand label.
    """
    call = ["model_name", "prompt_version", "error", "input_text", "latency_ms"]
    truth = labels.select("label_id", normalise_label("category").alias("truth")).filter(F.col("truth").isNotNull())
    classified = runs.filter(F.col("task") == "classify").select("task", "label_id", normalise_label("predicted").alias("prediction"), *call)
    classified = classified.join(truth, "label_id", "left").select(
        "task", *call, F.col("prediction").isNotNull().alias("usable"), F.when(F.col("truth").isNotNull(), right().cast("int")).alias("right")
    )
    replied = parse_model_replies(runs, call).select("task", *call, (F.col("status") == "ok").alias("usable"), F.lit(None).cast("int").alias("right"))
    waited = lambda share: F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY latency_ms) AS BIGINT)")
    return (
        classified.unionByName(replied)
        .groupBy("model_name", "prompt_version", "task")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count("error").alias("failed"),
            F.count_if(F.col("error").isNull() & ~F.col("usable")).alias("unusable"),
            (F.count(F.lit(1)) - F.count_distinct("input_text")).alias("repeated_calls"),
            waited(0.5).alias("latency_p50_ms"),
            waited(0.95).alias("latency_p95_ms"),
            F.avg("right").alias("accuracy"),
        )
    )
