import re

from galecast.llm.contamination import drop_contaminated, passage_finder
from tests.llm.conftest import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, width=10):
    doc, hit, found = split(text), set(), set()
    for item, item_text in items:
        parts = split(item_text)
        size = min(width, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == parts[i:i + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} - {"None"}
    return len(doc), len(hit), sorted(found)


def items(spark):
    rows = [(1, words(50, 25)), (2, "One two."), (3, None), (4, ""), (5, "tie"), (None, "a"), (6, words(50, 14)), (6, "same TEXT here"), (7, "the the the the the the the the the the the")]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


def test_passages_equal_a_plain_search(spark, odd_documents):
    rows, benchmark = items(spark)
    extra = [(100, words(8, 30) + " " + words(50, 25).upper() + "," + words(50, 12)), (101, "the " * 40), (102, "one, TWO! one two")]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    for block_bytes in (1 << 20, 60, 1):
        find = passage_finder(benchmark, 10, block_bytes=block_bytes)
        for r in documents.select("text", find(documents.text).alias("f")).collect():
            hit = sum(s.stop - s.start for s in r.f.spans)
            assert (r.f.n_words, hit, r.f["items"]) == plain_search(r.text, rows)


def test_clean_documents_stay(spark, odd_documents, clashing_documents, no_documents):
    rows, benchmark = items(spark)
    for documents in (odd_documents, clashing_documents):
        kept = drop_contaminated(documents, benchmark)
        assert kept.columns == documents.columns
        clean = [r for r in documents.collect() if not plain_search(r.text, rows)[1]]
        assert sorted(kept.collect(), key=str) == sorted(clean, key=str)
    assert drop_contaminated(no_documents, benchmark).count() == 0
    assert drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
