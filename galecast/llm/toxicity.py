"""Toxic texts, found by a support vector machine over a subsequence string kernel.

The kernel compares two words by the letter sequences they share in order, gaps allowed: each shared sequence
counts less the further its letters lie apart. So `id-iot` and `idiiot` stay close to `idiot`, and the endings
of an inflected insult cost little. Letters written apart (`i d i o t`) are read as one word.

Nyström landmarks make the kernel cheap: a word is described by its likeness to a few dozen known words. The
learnt weights of all landmarks fold into one table of weights for letter sequences, so scoring a word needs no
landmark at all. A text adds up what its words say: how much likelier words of such a weight are in toxic texts than
in clean ones. So one clear insult counts, and so do several words of which each alone would prove little.
"""

from __future__ import annotations

import re
import string
import zlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.workspace import ensure_checkpoint_dir, read_input, ship_package

#: Labelled documents of either class that training reads at most, chosen by a hash of their id.
SAMPLE = 1500
#: Words of clean sentences that training compares with at most, also chosen by hash.
CLEAN_WORDS = 150_000
#: Landmarks of either class.
LANDMARKS = 64
#: Words of toxic documents to learn from at most, the most frequent first.
TOXIC_WORDS = 4000
#: Evidence (log-likelihood ratio) that a beginning or ending of words needs to count as a sign of toxic documents.
EVIDENCE = 24.0
#: Toxic documents of the sample, less clean ones, that a further part has to point out.
NEW_DOCUMENTS = 3.0
#: Margins that part the words of a text into steps; each step has a weight of its own.
STEPS = np.arange(-1.0, 2.01, 0.25)

ORDER, DECAY = 3, 0.7
LETTERS = 64
#: Marks that may stand around a word.
MARKS = string.punctuation
#: Longer words are read in overlapping windows of this many letters.
WINDOW = 16
#: Words whose margin a Python worker remembers, and texts that it splits into words at a time.
REMEMBERED, PART = 60_000, 300


def _letters(words: list[str]) -> np.ndarray:
    """Letter classes (words x letters) of words of equal length, with a mark at either end."""
    codes = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return np.where((codes >= 97) & (codes <= 122), codes - 96, 27 + codes % 37).astype(np.int64)


def _kernel(same: np.ndarray) -> np.ndarray:
    """The subsequence kernel of pairs of words; same[i, j] says which pairs agree in letters i and j."""
    n, m, rest = same.shape[0], same.shape[1], same.shape[2:]
    same = same.astype(np.float32) * np.float32(DECAY**2)
    before = np.ones((n + 1, m + 1, *rest), np.float32)
    for _ in range(ORDER - 1):
        after = np.zeros_like(before)
        for i in range(n):
            run = np.zeros(rest, np.float32)
            for j in range(m):
                run = DECAY * run + same[i, j] * before[i, j]
                after[i + 1, j + 1] = DECAY * after[i, j + 1] + run
        before = after
    return np.einsum("ij...,ij...->...", same, before[:n, :m])


def _by_length(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places in the list, letters) for the words of each length."""
    sizes = np.array([len(word) for word in words])
    return [(at := np.flatnonzero(sizes == size), _letters([words[i] for i in at])) for size in np.unique(sizes)]


def _own(letters: np.ndarray) -> np.ndarray:
    return np.sqrt(_kernel((letters[:, :, None] == letters[:, None, :]).transpose(1, 2, 0)))


def likeness(words: list[str], others: list[str]) -> np.ndarray:
    """The normalised kernel, 0 to 1, of every word with every other word (words x others)."""
    result = np.zeros((len(words), len(others)), np.float32)
    for at, a in _by_length(words):
        for there, b in _by_length(others):
            for part in range(0, len(at), 2000):
                piece = a[part:part + 2000]
                same = (piece[:, None, :, None] == b[None, :, None, :]).transpose(2, 3, 0, 1)
                result[np.ix_(at[part:part + 2000], there)] = _kernel(same) / _own(piece)[:, None] / _own(b)[None, :]
    return result


def words_of(text: str) -> set[str]:
    """The distinct words of a text in lower case, without marks around them; runs of single letters also count as one word."""
    words = [word for piece in text.lower().split() if (word := piece.strip(MARKS))]
    single = "".join(["x" if len(word) == 1 else " " for word in words])
    spelt = {"".join(words[run.start():run.end()]) for run in re.finditer("x{3,}", single)}
    return {piece for word in spelt.union(words) for piece in ([word] if len(word) <= WINDOW else _windows(word))}


def _windows(word: str) -> list[str]:
    return [word[at:at + WINDOW] for at in range(0, len(word) - WINDOW // 2, WINDOW // 2)]


@dataclass
class ToxicityModel:
    """Weights of letter sequences, what a word of each step of margins says, and how their sum becomes a probability."""

    weights: np.ndarray
    bias: float
    evidence: np.ndarray = field(default_factory=lambda: np.zeros(len(STEPS) + 1))
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        result = np.zeros(len(words), np.float32)
        for at, letters in _by_length(words):
            columns, size = letters.T, letters.shape[1]
            total = np.zeros(len(at), np.float32)
            for i in range(size - 2):
                for j in range(i + 1, size - 1):
                    pair = (columns[i] * LETTERS + columns[j]) * LETTERS
                    for k in range(j + 1, size):
                        total += np.float32(DECAY ** (k - i + 1)) * self.weights[pair + columns[k]]
            result[at] = total / _own(letters)
        return result + self.bias

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """For texts given by their number of words in each step."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (counts @ self.evidence) + self.shift, -30, 30)))


def _fit_margin(features: np.ndarray, toxic: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss and balanced classes, by Newton steps."""
    x = np.c_[features, np.ones(len(features))]
    y = np.where(toxic, 1.0, -1.0)
    balance = np.where(toxic, 1 / max(1, toxic.sum()), 1 / max(1, (~toxic).sum())) * len(y) / 2 * cost
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * balance[inside, None]
        step = np.linalg.solve(part.T @ x[inside] + np.eye(len(w)), part.T @ y[inside])
        if np.allclose(step, w, atol=1e-6):
            break
        w = step
    return w[:-1], float(w[-1])


def _fit_probability(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through labelled margins, with targets kept off 0 and 1."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, w = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p))
    return float(w[0]), float(w[1])


def train(sentences: DataFrame) -> ToxicityModel:
    """Learn the weights of words from sentences (columns doc, sentence, toxic); those of one document share its label.

    In a toxic document only some words are toxic. The words to learn from are those with a beginning or an ending, of
    any length, that is tied to toxic documents and helps to point them out, see `telling_parts`, if they are more
    frequent in toxic documents themselves; the other words of clean sentences are examples of clean words.
    Without toxic or without clean sentences nothing can be learnt, and every text gets the share of toxic ones.
    """
    words = sentences.select("doc", "toxic", F.explode(F.split(F.lower("sentence"), r"\s+")).alias("word"))
    words = words.withColumn("word", F.btrim("word", F.lit(MARKS)))
    begins = F.sequence(F.lit(0), F.greatest(F.lit(0), F.length("word") - WINDOW // 2 - 1), F.lit(WINDOW // 2))
    windows = F.when(F.length("word") <= WINDOW, F.array("word")).otherwise(F.transform(begins, lambda at: F.substr("word", at + 1, F.lit(WINDOW))))
    words = words.select("doc", "toxic", F.explode(windows).alias("word")).where("length(word) > 1").distinct().checkpoint()
    totals = {row["toxic"]: row["n"] for row in words.groupBy("toxic").agg(F.count_distinct("doc").alias("n")).collect()}
    bad, good = totals.get(True, 0), totals.get(False, 0)
    if not bad or not good:
        return ToxicityModel(np.zeros(LETTERS**3, np.float32), 0.0, slope=0.0, shift=30.0 if bad else -30.0)
    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    sizes = F.sequence(F.lit(4), F.length("word") + 2)
    parts = F.array_union(F.transform(sizes, lambda n: F.substr(marked, F.lit(1), n)), F.transform(sizes, lambda n: F.substr(marked, F.length("word") + 3 - n, n)))
    in_texts = [F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")]
    counts = words.select("doc", "toxic", F.explode(parts).alias("part")).distinct().groupBy("part").agg(*in_texts)
    share = bad / (bad + good)
    term = lambda n, p: F.when(n > 0, n * F.log(n / ((F.col("a") + F.col("b")) * p))).otherwise(0.0)
    evidence = 2 * (term(F.col("a"), share) + term(F.col("b"), 1 - share))
    odds = F.log((F.col("a") + 0.5) / (F.col("b") + 0.5) * (good + 1) / (bad + 1))
    telling = counts.where((evidence > EVIDENCE) & (odds > 0)).select("part")
    by_word = words.groupBy("word").agg(*in_texts).checkpoint()
    signs = by_word.select("word", F.explode(parts).alias("part")).join(telling, "part").checkpoint()
    held = words.join(signs, "word").select("part", "doc", "toxic").distinct().toArrow()  # some rows for each document of the sample
    chosen = telling_parts(held["part"].to_pylist(), held["doc"].to_pylist(), held["toxic"].to_pylist(), bad, good)
    oftener = F.col("a") * good > F.col("b") * bad  # a few clean documents may hold an insult too
    insults = signs.where(F.col("part").isin(chosen)).select("word").distinct().join(by_word, "word").where(oftener)
    toxic = [row["word"] for row in insults.orderBy(F.desc("a"), "word").limit(TOXIC_WORDS).collect()]
    clean = {row["word"] for row in by_word.where("b > 0").select("word").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS).collect()}.difference(toxic)
    if not toxic:
        return ToxicityModel(np.zeros(LETTERS**3, np.float32), 0.0, slope=0.0, shift=float(np.log(share / (1 - share))))
    return learn_words(toxic, sorted(clean, key=lambda word: (zlib.crc32(word.encode()), word)))


def telling_parts(parts: list[str], docs: list, toxic: list[bool], bad: int, good: int) -> list[str]:
    """The parts of words that together point out most toxic and fewest clean documents; each row says that a document holds a part.

    The next part chosen is always the one that adds most. So an insult of a rare language counts although commoner
    ones are clearer, as long as it points out NEW_DOCUMENTS toxic documents that no other part did.
    """
    part_names, part_at = np.unique(np.array(parts, str), return_inverse=True)
    _, doc_at = np.unique(np.array(docs, str), return_inverse=True)
    holds = np.zeros((int(doc_at.max(initial=-1)) + 1, len(part_names)), bool)
    holds[doc_at, part_at] = True
    worth = np.zeros(len(holds))
    worth[doc_at] = np.where(toxic, 1.0, -bad / good)  # clean documents count as much as toxic ones in all
    chosen: list[str] = []
    while len(part_names):
        gains = worth @ holds
        best = int(gains.argmax())
        if gains[best] < NEW_DOCUMENTS:
            break
        chosen.append(str(part_names[best]))
        worth[holds[:, best]] = 0.0
    return chosen


def _unlike(words: list[str], wanted: int) -> list[str]:
    """Words that span the others best: each is the one least explained by those before it (pivoted Cholesky)."""
    left = likeness(words, words).astype(float)
    chosen: list[int] = []
    while len(chosen) < min(wanted, len(words)) and left.diagonal().max() > 1e-3:
        at = int(left.diagonal().argmax())
        chosen.append(at)
        left -= np.outer(left[:, at], left[at]) / left[at, at]
    return [words[at] for at in chosen]


def learn_words(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """The support vector machine that parts toxic from clean words."""
    landmarks = _unlike(toxic[:10 * LANDMARKS], LANDMARKS) + clean[:LANDMARKS]
    own = likeness(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh(own)
    keep = values > 1e-3
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    known, examples = toxic + clean[:4000], likeness(toxic + clean[:4000], landmarks) @ whiten
    for step in range(3):  # each time, learn once more with the clean words that look most toxic so far
        weight, bias = _fit_margin(examples, np.arange(len(known)) < len(toxic))
        model = ToxicityModel(_sequence_weights(landmarks, whiten @ weight), bias)
        if step < 2:
            nearest = [clean[i] for i in np.argsort(-model.margins(clean), kind="stable")[:2000]]
            if new := [word for word in nearest if word not in set(known)]:
                known, examples = known + new, np.r_[examples, likeness(new, landmarks) @ whiten]
    return model


def weigh_texts(model: ToxicityModel, counts: np.ndarray, toxic: np.ndarray) -> None:
    """Set what each step says, and the curve of probabilities, from the step counts of labelled texts."""
    bad, good = counts[toxic].sum(axis=0) + 1.0, counts[~toxic].sum(axis=0) + 1.0
    evidence = np.log(bad / bad.sum()) - np.log(good / good.sum())
    seen = np.flatnonzero(counts.sum(axis=0) >= 10)  # what steps with fewer words say lies between their neighbours
    model.evidence = np.interp(np.arange(len(evidence)), seen, evidence[seen]) if len(seen) else evidence
    model.slope, model.shift = _fit_probability(counts @ model.evidence, toxic)


def _sequence_weights(landmarks: list[str], weight: np.ndarray) -> np.ndarray:
    """The landmarks' weights as one table over sequences of three letters."""
    table = np.zeros(LETTERS**3)
    for at, letters in _by_length(landmarks):
        scale = weight[at] / _own(letters)
        size = letters.shape[1]
        for i in range(size - 2):
            for j in range(i + 1, size - 1):
                for k in range(j + 1, size):
                    np.add.at(table, (letters[:, i] * LETTERS + letters[:, j]) * LETTERS + letters[:, k], scale * DECAY ** (k - i + 1))
    return table.astype(np.float32)


@lru_cache(maxsize=1)
def _remembered(model) -> dict:
    """The steps of words that this Python worker has looked up with a model."""
    return {}


def count_steps(model: ToxicityModel, known: dict, texts: pa.Array) -> np.ndarray:
    """How many distinct words of each text lie in each step (texts x steps); known holds the steps of words."""
    counts = np.zeros((len(texts), len(STEPS) + 1))
    for start in range(0, len(texts), PART):
        rows = [words_of(text or "") for text in texts[start:start + PART].to_pylist()]
        if len(known) > REMEMBERED:
            known.clear()
        if new := list(set().union(*rows).difference(known)):
            known.update(zip(new, np.searchsorted(STEPS, model.margins(new)).tolist()))
        for at, row in enumerate(rows, start):
            counts[at] = np.bincount(list(map(known.__getitem__, row)), minlength=len(STEPS) + 1)
    return counts


def toxicity(spark: SparkSession, model: ToxicityModel):
    """A function of a text column: the probability, 0 to 1, that the text is toxic; null counts as empty."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.probability(count_steps(sent.value, _remembered(sent), texts)), pa.float64())

    return score


def _steps(spark: SparkSession, model: ToxicityModel):
    """A function of a text column: the number of its words in each step."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_steps(sent.value, _remembered(sent), texts).tolist(), pa.list_(pa.float64()))

    return count


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Train on documents that have a label, at most `sample` of either class.

    A document labelled more than once is toxic if any label says so; null labels and null texts teach nothing.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    marks = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("doc")).agg((F.max(label_col) > 0).alias("toxic"))
    chosen = [marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc"), "doc").limit(sample) for kind in (True, False)]
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    known = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc").checkpoint()  # 2 * sample ids at most
    model = train(known.select("doc", "toxic", F.explode(F.split("text", r"[.!?\n]+")).alias("sentence")))
    if model.slope:
        rows = known.select("toxic", _steps(spark, model)(F.col("text")).alias("counts")).collect()  # a few numbers for each document of the sample
        weigh_texts(model, np.array([row["counts"] for row in rows]), np.array([row["toxic"] for row in rows]))
    return model


def held_out(id_col: Column) -> Column:
    """A quarter of the documents, by the CRC-32 of their id, that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents with a toxicity below the threshold, all columns kept."""
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.where(toxicity(documents.sparkSession, model)(F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, from labels of the documents that are not held out."""
    documents, labels = read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
