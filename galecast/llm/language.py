"""The language of a text, by a sparse multinomial logistic regression over character n-grams.

A text becomes a TF-IDF vector of its one to three letter sequences, which are hashed into a fixed number of buckets.
Document frequencies count all documents to learn from. The weights are learnt from a bounded sample of them by
follow-the-regularised-leader: each weight keeps its own pace and stays exactly zero until the evidence outweighs the
L1 penalty, while the L2 penalty holds the others small. At last one temperature, fitted to documents that the weights
have not seen, makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.workspace import ensure_checkpoint_dir, read_input, ship_package

#: Documents that the weights and the temperature are learnt from at most, spread evenly over the languages.
SAMPLE = 4000
#: Buckets of letter sequences, and the longest sequence.
BUCKETS, LONGEST = 1 << 16, 3
#: Pace, and L1 and L2 penalties, of the training; times that it sees each document.
PACE, L1, L2, PASSES = 0.5, 0.05, 0.1, 3
#: Every so many documents of the sample one is kept for the temperature.
CALIBRATE = 5
#: Letters that are hashed at a time.
BLOCK = 1 << 20
#: What is answered for a text without letters.
UNKNOWN = "und"


def bucket_counts(text: str) -> np.ndarray:
    """How often the letter sequences of a whole text fall in each bucket; case does not matter."""
    counts = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), BLOCK):
        block = codes[at:at + BLOCK + LONGEST - 1]
        hashed = np.zeros(len(block), np.uint32)
        for size in range(1, LONGEST + 1):
            # Multiplicative hashing: odd constants near 2**32 / golden ratio and 2**32 / pi.
            hashed = (hashed[:len(block) - size + 1] + block[size - 1:]) * np.uint32(2654435769) + np.uint32(1367130551)
            counts += np.bincount(hashed[:BLOCK] >> 16, minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Languages, the inverse document frequency of each bucket, weights (buckets x languages), bias and temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """The probability of each language for each text (texts x languages)."""
        margins = np.zeros((len(texts), len(self.languages)))
        for at, text in enumerate(texts):
            used, values = vector(bucket_counts(text), self.rarity)
            margins[at] = values @ self.weights[used] + self.bias
        return _softmax(margins / self.temperature)


def vector(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets in use and their TF-IDF values, scaled to length one."""
    used = np.flatnonzero(counts)
    values = counts[used] * rarity[used]
    return used, (values / max(np.sqrt(values @ values), 1e-12)).astype(np.float32)


def _softmax(margins: np.ndarray) -> np.ndarray:
    powers = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from (buckets, values, class) examples, by follow-the-regularised-leader.

    Each weight is the one that would have done best so far under both penalties: `pull` sums its gradients, less
    what earlier weights already answered for, and `energy` their squares. The bias, in the last row, has no penalty.
    """
    pull, energy = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def leader(rows: np.ndarray) -> np.ndarray:
        z, free = pull[rows], (rows == BUCKETS)[:, None]
        beyond = np.sign(z) * np.maximum(np.abs(z) - np.where(free, 0.0, L1), 0.0)
        return -beyond / ((1.0 + np.sqrt(energy[rows])) / PACE + np.where(free, 0.0, L2))

    for _ in range(PASSES):
        for used, values, kind in examples:
            rows, x = np.r_[used, BUCKETS], np.r_[values, 1.0]
            weights = leader(rows)
            error = _softmax(x @ weights)
            error[kind] -= 1.0
            slope = x[:, None] * error
            grown = energy[rows] + slope**2
            pull[rows] += slope - (np.sqrt(grown) - np.sqrt(energy[rows])) / PACE * weights
            energy[rows] = grown
    final = leader(np.arange(BUCKETS + 1))
    return final[:-1].astype(np.float32), final[-1]


def fit_temperature(margins: np.ndarray, kinds: np.ndarray) -> float:
    """The temperature under which unseen margins give their true classes the highest likelihood."""
    if not len(kinds):
        return 1.0
    tried = np.geomspace(0.02, 20, 200)
    loss = [-np.log(np.maximum(_softmax(margins / t)[np.arange(len(kinds)), kinds], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last number counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[:-1] += bucket_counts(text.as_py()) > 0
                found[-1] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "texts"])

    sums = texts.mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    total = np.zeros(BUCKETS + 1, np.int64)
    total[sums["bucket"].to_numpy()] = sums["texts"].to_numpy()
    return total


def fit_languages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from all documents with a language and a text; None if there are none.

    Document frequencies count every document. Weights and temperature come from `sample` documents at most, chosen
    by a hash of the id, as many of each language as there are.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    known = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    frequencies = _document_frequencies(known.select("text"))
    if not frequencies[-1]:
        return None
    rarity = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1.0
    # A hash draws about twice as many documents of each language as can be needed, so that none gathers in one task;
    # the model holds a column for each language anyway, so there are few of them to broadcast.
    numbered = known.select("id", "lang", F.xxhash64("id").alias("draw"))
    share = numbered.groupBy("lang").agg((F.lit(2.0 * sample) / F.count(F.lit(1))).alias("share"))
    likely = numbered.join(F.broadcast(share), "lang").where(F.pmod("draw", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    by_hash = Window.partitionBy("lang").orderBy("draw", "id")
    drawn = likely.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample)
    drawn = drawn.orderBy("place", "lang").limit(sample).select("id", "lang", "place").checkpoint()

    @F.arrow_udf("struct<used: array<int>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            counts = bucket_counts(text.as_py())
            used = np.flatnonzero(counts)
            rows.append({"used": used.astype(np.int32), "counts": counts[used].astype(np.int32)})
        return pa.array(rows, pa.struct([("used", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    # A few thousand ids at most are sent to the executors, and as many vectors come back.
    rows = known.join(F.broadcast(drawn), ["id", "lang"]).select("lang", "place", "id", counted("text").alias("n")).toArrow()
    order = np.lexsort((rows["id"].to_numpy(), rows["lang"].to_numpy(zero_copy_only=False).astype(str), rows["place"].to_numpy()))
    languages = sorted(set(rows["lang"].to_pylist()))
    learn, check = [], []
    for at in order.tolist():
        n = rows["n"][at]
        used, counts = n["used"].values.to_numpy(), n["counts"].values.to_numpy()
        values = counts * rarity[used]
        values = (values / np.sqrt(values @ values)).astype(np.float32)
        kept = rows["place"][at].as_py() % CALIBRATE == 0
        (check if kept else learn).append((used, values, languages.index(rows["lang"][at].as_py())))
    model = LanguageModel(languages, rarity, *follow_the_leader(learn, len(languages)))
    margins = np.array([values @ model.weights[used] + model.bias for used, values, _ in check])
    model.temperature = fit_temperature(margins, np.array([kind for *_, kind in check]))
    return model


def language(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """Language (lang) and its probability (score) of a text column, as a struct.

    A text that is null or has no letter gets `und` and 0.0, and so does every text without a model.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for at in range(0, len(texts), 500):
            found = sent.value.probabilities([text or "" for text in texts[at:at + 500].to_pylist()])
            best += [sent.value.languages[k] for k in found.argmax(axis=1)]
            scores.append(found.max(axis=1))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def held_out(id_col: Column) -> Column:
    """A fifth of the documents, by the CRC-32 of their id, that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    documents = read_input(spark, data_dir, "documents")
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
