import hashlib
import random

from galecast.llm.copies import copy_groups, drop_copies, merge_copies


def expected(rows):
    keep, size = {}, {}
    for id_, text in rows:
        text = text or ""
        size[text] = size.get(text, 0) + 1
        keep[text] = max(keep.get(text, -1), -1 if id_ is None else id_)
    return sorted(
        ((id_, None if keep[text or ""] < 0 else keep[text or ""], size[text or ""], (-1 if id_ is None else id_) == keep[text or ""], hashlib.sha256((text or "").encode()).hexdigest())
         for id_, text in rows), key=str)


def test_every_row_names_the_row_that_stays(odd_documents, clashing_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for documents in (odd_documents, clashing_documents):
        assert sorted(map(tuple, copy_groups(documents).collect()), key=str) == expected(rows)
    assert copy_groups(no_documents).count() == 0


def test_dropping_copies_keeps_columns_and_the_largest_id(odd_documents, clashing_documents, no_documents):
    for documents in (odd_documents, clashing_documents):
        kept = drop_copies(documents)
        assert kept.columns == documents.columns
        rows = kept.collect()
        everything = documents.collect()
        assert len(rows) == len({r.text or "" for r in everything})
        assert all(r in everything for r in rows)
        assert {r.doc_id for r in rows if r.text == "tie"} == {10}
    assert drop_copies(no_documents).count() == 0


def test_spilling_gives_the_same_groups_as_a_table_that_holds_all():
    made = random.Random(1)
    texts = ["t" * made.randint(0, 50) + str(made.randint(0, 300)) for _ in range(5000)]
    records = [(hashlib.sha256(text.encode()).digest(), text, (True, k, 0), {"k": k}, 1) for k, text in enumerate(texts)]
    outcome = lambda limit: sorted((text, rank, row["k"], copies) for _, text, rank, row, copies in merge_copies(iter(records), limit))
    whole = outcome(10**9)
    assert outcome(200) == whole == outcome(0)
    assert len(whole) == len(set(texts)) and sum(copies for *_, copies in whole) == len(texts)


def test_texts_with_equal_digests_stay_apart():
    records = [(b"0" * 32, text, (True, k, 0), None, 1) for k, text in enumerate(["a", "b", "a"])]
    assert sorted((text, copies) for _, text, _, _, copies in merge_copies(records)) == [("a", 2), ("b", 1)]
