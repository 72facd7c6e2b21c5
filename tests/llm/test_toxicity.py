import random

from galecast.llm.toxicity import drop_toxic, fit_toxicity, likeness, toxicity, train
from tests.llm.conftest import words


def labelled(spark):
    """Made-up prose with invented insults in half of the documents."""
    made = random.Random(4)
    texts, marks = [], []
    for k in range(400):
        parts = words(k, 60).split()
        if k % 2:
            parts[made.randint(0, 59)] = made.choice(["grobnik", "zwurfel", "grobniks"])
        texts.append((k, " ".join(parts) + ".", "x", "y", 0))
        marks.append((k, k % 2))
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long"), spark.createDataFrame(marks + [(None, 1), (3, None), (5, 1)], "doc_id long, toxic int")


def test_kernel_follows_its_definition():
    def plain(a, b):
        from itertools import combinations

        a, b = f" {a} ", f" {b} "
        runs = lambda t: [("".join(t[i] for i in at), 0.7 ** (at[-1] - at[0] + 1)) for at in combinations(range(len(t)), 3)]
        return sum(x * y for s, x in runs(a) for t, y in runs(b) if s == t)

    names = ["idiot", "id-iot", "toad", "oo"]
    found = likeness(names, names)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            assert abs(found[i, j] - plain(a, b) / (plain(a, a) * plain(b, b)) ** 0.5) < 1e-4


def test_held_out_texts_and_altered_insults(spark, odd_documents, no_documents, clashing_documents):
    documents, marks = labelled(spark)
    model = fit_toxicity(documents, marks.where("doc_id < 300 or doc_id is null"))
    score = toxicity(spark, model)
    rows = documents.where("doc_id >= 300").select("doc_id", score(documents.text).alias("p")).collect()
    assert sum((r.p >= 0.3) == bool(r.doc_id % 2) for r in rows) >= 97
    altered = spark.createDataFrame([(t,) for t in ("a grob-nik here", "g r o b n i k", "GROBNIIK", "plain words", "", None)], "text string")
    assert [r.p >= 0.3 for r in altered.select(score(altered.text).alias("p")).collect()] == [True, True, True, False, False, False]
    assert sorted(drop_toxic(clashing_documents, marks).columns) == sorted(clashing_documents.columns)
    assert drop_toxic(no_documents, marks).count() == 0


def test_nothing_to_learn(spark, odd_documents):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity(spark, fit_toxicity(odd_documents, empty))
    assert {r.p < 0.3 for r in odd_documents.select(score(odd_documents.text).alias("p")).collect()} == {True}
    one_sided = spark.createDataFrame([(1, "all fine", False)], "doc long, sentence string, toxic boolean")
    assert train(one_sided).slope == 0


def test_several_weak_signs_add_up(spark):
    """Made-up prose: toxic texts hold five words with one stem, and some clean texts hold one."""
    made = random.Random(8)
    ends = [a + b for a in ("ra", "tion", "ment", "sch", "ing", "lo", "berg", "heit", "ung", "zu") for b in ("au", "pf", "tz", "ber", "ge", "te", "ie", "er", "st", "keit")]
    texts, marks = [], []
    for k in range(600):
        stems = 5 if k % 2 else int(made.random() < 0.15)
        texts.append((k, " ".join([*words(k, 60).split(), *("vorklich" + made.choice(ends) for _ in range(stems))])))
        marks.append((k, k % 2))
    documents, marks = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, toxic int")
    score = toxicity(spark, fit_toxicity(documents, marks.where("doc_id < 400")))
    rows = documents.where("doc_id >= 400").select("doc_id", score(documents.text).alias("p")).collect()
    assert sum((r.p >= 0.3) == bool(r.doc_id % 2) for r in rows) >= 190


def test_insults_in_a_few_clean_texts_are_still_learnt(spark):
    documents, marks = labelled(spark)
    slips = [(1000 + k, f"{words(k, 40)} {insult} {words(k + 9, 20)}", "x", "y", 0) for k, insult in enumerate(["grobnik", "zwurfel", "grobniks"])]
    more = documents.union(spark.createDataFrame(slips, documents.schema))
    score = toxicity(spark, fit_toxicity(more, marks.where("doc_id < 300").union(spark.createDataFrame([(k, 0) for k, *_ in slips], marks.schema))))
    rows = documents.where("doc_id >= 300").select("doc_id", score(documents.text).alias("p")).collect()
    assert sum((r.p >= 0.3) == bool(r.doc_id % 2) for r in rows) >= 97
