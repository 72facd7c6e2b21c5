import numpy as np
from pyspark.sql import functions as F

from galecast.llm.language import BLOCK, bucket_counts, document_languages, fit_languages, fit_temperature, language
from galecast.workspace import read_input


def test_held_out_documents(spark, sf_small):
    found = document_languages(spark, sf_small).where("held_out").join(read_input(spark, sf_small, "documents"), "doc_id")
    rows = found.where("lang is not null and lang_pred != 'und'").select("lang", "lang_pred", "score").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert len(rows) > 100 and np.mean(right) > 0.97
    assert abs(np.mean([r.score for r in rows]) - np.mean(right)) < 0.05


def test_odd_texts(spark, odd_documents, no_documents, clashing_documents):
    model = fit_languages(odd_documents)
    for rows in (odd_documents, clashing_documents):
        found = rows.select("text", language(spark, model, F.col("text")).alias("found")).collect()
        assert len(found) == odd_documents.count()
        for text, (lang, score) in found:
            letters = any(c.isalpha() for c in text or "")
            assert (lang, score) == (("en", 1.0) if letters else ("und", 0.0))
    assert fit_languages(no_documents) is None
    assert no_documents.select(language(spark, None, F.col("text"))).count() == 0
    assert odd_documents.select(language(spark, None, F.col("text")).alias("l")).where("l.lang != 'und'").isEmpty()


def test_long_texts_are_counted_whole():
    text = "añ b" * (BLOCK // 4) + "zz"
    size = len(text) + 2
    assert bucket_counts(text).sum() == 3 * size - 3
    assert (bucket_counts(text) == bucket_counts(text.upper())).all()


def test_temperature_softens_margins_that_promise_too_much():
    margins = np.array([[9.0, 0.0]] * 8)
    assert fit_temperature(margins, np.array([0] * 6 + [1] * 2)) > 5
    assert fit_temperature(margins, np.zeros(8, int)) < 1
