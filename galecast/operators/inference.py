"""Batch inference jobs with a caller-supplied model.

A model is any picklable object offering some of:

    classify(texts: list[str], labels: list[str]) -> list[str]
    extract(texts: list[str], fields: list[str]) -> list[dict]
    generate(prompts: list[str]) -> list[str]

Each job sends every distinct input once: inputs are deduplicated in Spark, the distinct values are sent from
`mapInPandas`, and replies are joined back. Inputs are sent one by one, unless the model sets `reports_errors`:
then it gets whole batches and returns an exception in place of each reply that it cannot give. So a bad input only
marks its own row with an error, and no input is sent again for it; replies are checked (a label from the list, a
JSON object of string members) before they are trusted.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galecast.tables.snapshots import SnapshotTable
from galecast.workspace import ship_package


def _call_rows(model, fn, items):
    """(reply, error) for each input, each sent to the model exactly once.

    A model with a true `reports_errors` gets the whole batch and puts an exception in the place of a reply that it
    cannot give. Any other model gets one input at a time, so that a failure costs no other input a second call.
    """
    size = len(items) if getattr(model, "reports_errors", False) else 1
    out = []
    for at in range(0, len(items), size):
        sent = items[at:at + size]
        try:
            replies = list(fn(sent))
            if len(replies) != len(sent):
                raise ValueError(f"model returned {len(replies)} replies for {len(sent)} inputs")
        except Exception as exc:  # the error is the result of what was sent
            replies = [exc] * len(sent)
        out += [(None, f"{type(r).__name__}: {r}") if isinstance(r, Exception) else (r, None) for r in replies]
    return out


def _distinct_inputs(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("input")).filter(F.col("input").isNotNull()).distinct()


CLASSIFY_SCHEMA = T.StructType(
    [T.StructField("input", T.StringType()), T.StructField("label", T.StringType()), T.StructField("error", T.StringType())]
)


def _classify_batches(model, labels):
    allowed = list(labels)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            texts = list(pdf["input"])
            if not texts:
                continue
            out_label, out_error = [], []
            for reply, err in _call_rows(model, lambda xs: model.classify(xs, allowed), texts):
                if err is None and reply not in allowed:
                    err, reply = f"reply is not one of the labels: {reply!r}", None
                out_label.append(reply)
                out_error.append(err)
            yield pd.DataFrame({"input": texts, "label": out_label, "error": out_error})

    return run


def classify_distinct(inputs: DataFrame, labels, model) -> DataFrame:
    """(input, label, error) for each distinct input; label is exactly one of `labels` or null on failure."""
    ship_package(inputs.sparkSession)
    return inputs.mapInPandas(_classify_batches(model, labels), CLASSIFY_SCHEMA)


def classify_text(df: DataFrame, col: str, labels, model, store: SnapshotTable | None = None) -> DataFrame:
    """Label every distinct non-null text of `col` with exactly one of `labels`.

    With a `store`, labels already stored are reused and only texts without a label are sent to the model,
    those that failed in an earlier run among them; the outcome is added to the store as its next version.
    """
    inputs = _distinct_inputs(df, col)
    if store is None:
        return classify_distinct(inputs, labels, model)
    known = store.read().where("error IS NULL") if store.exists() else None
    todo = inputs if known is None else inputs.join(known.select("input"), "input", "left_anti")
    fresh = classify_distinct(todo, labels, model)
    combined = fresh if known is None else known.unionByName(fresh)
    version = store.write(combined, "MERGE")
    return store.read(version).join(inputs, "input", "left_semi")


def _extract_schema(fields):
    return T.StructType(
        [T.StructField("input", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in fields]
        + [T.StructField("error", T.StringType())]
    )


def _extract_batches(model, fields):
    names = list(fields)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            texts = list(pdf["input"])
            if not texts:
                continue
            cols = {f: [] for f in names}
            errors = []
            for reply, err in _call_rows(model, lambda xs: model.extract(xs, names), texts):
                if err is None and not isinstance(reply, dict):
                    err, reply = f"reply is not a record: {reply!r}", None
                for f in names:
                    v = reply.get(f) if reply else None
                    cols[f].append(None if v is None else str(v))
                errors.append(err)
            yield pd.DataFrame({"input": texts, **cols, "error": errors})

    return run


def extract_fields(df: DataFrame, col: str, fields, model) -> DataFrame:
    """One string column per requested field for each distinct non-null text; null when absent or failed."""
    inputs = _distinct_inputs(df, col)
    ship_package(df.sparkSession)
    return inputs.mapInPandas(_extract_batches(model, fields), _extract_schema(fields))


GENERATE_SCHEMA = T.StructType(
    [T.StructField("input", T.StringType()), T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())]
)


def _generate_batches(model):
    def run(batches):
        import pandas as pd

        for pdf in batches:
            prompts = list(pdf["input"])
            if not prompts:
                continue
            pairs = _call_rows(model, model.generate, prompts)
            yield pd.DataFrame({"input": prompts, "reply": [p[0] for p in pairs], "error": [p[1] for p in pairs]})

    return run


def generate_distinct(prompts: DataFrame, model) -> DataFrame:
    """(input, reply, error) for each distinct prompt in column `input`."""
    ship_package(prompts.sparkSession)
    return prompts.mapInPandas(_generate_batches(model), GENERATE_SCHEMA)


def with_replies(prompted: DataFrame, replies: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with a prompt in column `input`, each with the reply to it.

    Spark takes replies to be as small as the columns that the prompts were made of, and would gather them all in the
    driver to send them to every executor. The hint keeps both sides spread over the cluster.
    """
    return prompted.join(replies.hint("merge"), "input", how)


def check_json_reply(reply, fields):
    """(values, error): the string members of a one-object JSON reply, or an error saying what is wrong."""
    if reply is None:
        return None, None
    try:
        obj = json.loads(reply)
    except (TypeError, ValueError) as exc:
        return None, f"reply is not JSON: {exc}"
    if not isinstance(obj, dict):
        return None, "reply is not a JSON object"
    values = {}
    for f in fields:
        v = obj.get(f)
        if not isinstance(v, str):
            return None, f"member {f!r} is missing or not a string"
        values[f] = v
    return values, None


def _structured_schema(fields):
    return T.StructType(
        [T.StructField("input", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in fields]
        + [T.StructField("error", T.StringType())]
    )


def _structured_batches(model, fields):
    names = list(fields)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            prompts = list(pdf["input"])
            if not prompts:
                continue
            cols = {f: [] for f in names}
            errors = []
            for reply, err in _call_rows(model, model.generate, prompts):
                values = None
                if err is None:
                    values, err = check_json_reply(reply, names)
                    if values is None and err is None:
                        err = "empty reply"
                for f in names:
                    cols[f].append(values[f] if values else None)
                errors.append(err)
            yield pd.DataFrame({"input": prompts, **cols, "error": errors})

    return run


def generate_structured(prompts: DataFrame, fields, model) -> DataFrame:
    """For each distinct prompt in column `input`, the members of a schema-checked JSON reply.

    The reply must be one JSON object whose `fields` are strings; otherwise every field is null and
    `error` says why.
    """
    ship_package(prompts.sparkSession)
    return prompts.mapInPandas(_structured_batches(model, fields), _structured_schema(fields))


def register_structured_function(spark: SparkSession, name: str, build_prompt, fields, model) -> None:
    """Register `name(args...)` in SQL: builds the prompt, calls the model, returns a checked struct.

    `build_prompt(*values) -> str | None` turns one row's arguments into a prompt (None: no call).
    """
    from pyspark.sql.functions import pandas_udf

    ship_package(spark)
    names = list(fields)
    ddl = "struct<" + ", ".join(f"{f}: string" for f in names) + ", error: string>"

    def answer(cols) -> pd.DataFrame:
        prompts = [build_prompt(*vals) for vals in zip(*cols)]
        todo = sorted({p for p in prompts if p is not None})
        results = {}
        if todo:
            for p, (reply, err) in zip(todo, _call_rows(model, model.generate, todo)):
                values = None
                if err is None:
                    values, err = check_json_reply(reply, names)
                    if values is None and err is None:
                        err = "empty reply"
                results[p] = (values, err)
        rows = []
        for p in prompts:
            values, err = results.get(p, (None, None))
            rows.append({**{f: (values[f] if values else None) for f in names}, "error": err})
        return pd.DataFrame(rows, columns=[*names, "error"])

    arity = build_prompt.__code__.co_argcount
    if arity == 1:

        def call(a: pd.Series) -> pd.DataFrame:
            return answer([a])

    elif arity == 2:

        def call(a: pd.Series, b: pd.Series) -> pd.DataFrame:
            return answer([a, b])

    elif arity == 3:

        def call(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.DataFrame:
            return answer([a, b, c])

    else:
        raise ValueError("SQL model functions take one to three arguments")
    spark.udf.register(name, pandas_udf(call, ddl).asNondeterministic())
