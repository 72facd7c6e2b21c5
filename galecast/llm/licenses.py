"""License notices in texts, found by voting along diagonals.

All rolling word k-grams of the texts are joined by hash to the places of the same k-grams in the templates. A copy
of a template puts its matches on one diagonal, where the distance between the place in the text and the place in the
template is constant; an inserted or missing word moves the rest to a neighbouring diagonal. Diagonals are counted,
neighbours merged, and a span is verified by the share of the template's words that its k-grams cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.workspace import read_input

#: Phrases that must stand word for word.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Notices that may differ in some words, but not in the one named last, if any.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", None),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", None),
    ("gpl", "this work is licensed under the gnu general public license version", "general"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "commons"),
)
#: Words of a k-gram: of phrases and short notices, and of notices of LONG words or more.
SHORT_GRAM, LONG_GRAM, LONG = 2, 4, 16
#: Diagonals this close belong to one copy, whose k-grams must cover this share of the notice's words.
DRIFT, SHARE = 3, 0.75

_WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text):
    """The words of a text column: runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _WORD_BREAK), "")


def _templates(spark: SparkSession, phrases, notices) -> DataFrame:
    rows = []
    for number, (label, text, key, exact) in enumerate([(*p, None, True) for p in phrases] + [(*n, False) for n in notices]):
        words = text.split()
        k = SHORT_GRAM if exact or len(words) < LONG else LONG_GRAM
        key_at = words.index(key) if key else None
        rows += [(number, label, exact, len(words), key_at, k, at, " ".join(words[at:at + k])) for at in range(len(words) - k + 1)]
    templates = spark.createDataFrame(rows, "template int, label string, exact boolean, length int, key_at int, k int, place int, gram string")
    # The phrases are arguments, which the caller holds in memory; so their k-grams go to all executors, however many
    # words the documents have.
    return F.broadcast(templates.withColumn("hash", F.xxhash64("gram")))


def license_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """(id, text_hash, label, exact, start, stop, share) of every copy of a phrase or notice; places in words from 0.

    Phrases and notices need SHORT_GRAM words at least. A null text has no words. Rows alike in id and text count once.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"), words_of(F.col(text_col)).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    rows = rows.select("id", "text_hash", pairs.alias("pairs"))
    both = F.zip_with("pairs", F.slice("pairs", 3, F.size("pairs")), lambda a, b: F.array(a, F.concat(a, F.lit(" "), b)))
    grams = rows.select("id", "text_hash", F.posexplode(both).alias("at", "both")).select("id", "text_hash", "at", F.explode("both").alias("found"))
    grams = grams.where("found is not null").withColumn("hash", F.xxhash64("found"))
    votes = grams.join(_templates(documents.sparkSession, phrases, notices), "hash").where(F.col("found") == F.col("gram"))
    diagonal = (F.col("at") - F.col("place")).alias("diagonal")
    template = ["id", "text_hash", "template", "label", "exact", "length", "key_at", "k"]
    counted = votes.groupBy(*template, diagonal).agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    along = Window.partitionBy("id", "text_hash", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT), F.lit(True))
    spans = counted.withColumn("copy", F.sum(apart.cast("int")).over(along)).groupBy(*template, "copy").agg(
        F.flatten(F.collect_list("places")).alias("places"), F.min("first").alias("start"), F.max("last").alias("last")
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("k") - 1))))
    spans = spans.withColumn("covered", covered).withColumn("share", F.size("covered") / F.col("length"))
    enough = F.when(F.col("exact"), F.col("share") == 1).otherwise((F.col("share") >= SHARE) & (F.col("key_at").isNull() | F.array_contains("covered", F.col("key_at"))))
    return spans.where(enough).select("id", "text_hash", "label", "exact", "start", (F.col("last") + F.col("k")).alias("stop"), "share")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document, with the labels that they stand for."""
    documents = read_input(spark, data_dir, "documents")
    found = license_spans(documents).groupBy("id", "text_hash").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"),
        F.max("share").alias("share"),
    )
    rows = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["hash"] == found["text_hash"]), "left")
    listed = lambda labels: F.coalesce(F.array_join(F.sort_array(labels), ","), F.lit(""))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        listed("base").alias("base_labels"), listed("all").alias("labels"), F.coalesce("share", F.lit(0.0)).alias("score"),
    )
