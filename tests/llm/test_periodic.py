import hashlib
import random

import numpy as np

from galecast.llm.periodic import find_runs, run_report


def plain(words: list) -> list:
    """Every run as (start, period, length), by trying all starts and periods."""
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, period, length) for (start, length), period in runs.items())


def texts() -> list:
    made, rng = [], random.Random(5)
    for size in [0, 1, 4, 5, 6, 7, 40, 41, 90, 300] * 12:
        letters = "ab" if size % 2 else "abcdefgh"
        words = [rng.choice(letters) for _ in range(size)]
        if size > 30:
            start, period = rng.randrange(size), rng.randrange(1, 12)
            words = [w if k < start else words[min(size - 1, start + (k - start) % period)] for k, w in enumerate(words)]
        made.append(" ".join(words))
    return made + ["x " * 5000, "ab\x85c\x1c d " * 4 + " ", "no run here at all", "ha ha ha ha ha\n\tha", "ha ha ha ha ha"]


def test_runs_are_those_of_a_search_over_all_periods():
    given = texts()
    for text, (size, runs, collapsed) in zip(given, find_runs([text.encode() for text in given])):
        words = text.encode().split()
        wanted = plain(words)
        assert [(r["start"], r["period"], r["length"]) for r in runs] == wanted
        dropped = {k for start, period, length in wanted for k in range(start + period, start + length)}
        assert size == len(words) and collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_a_long_text_with_many_runs_is_searched_in_good_time():
    words = [w for k in range(20_000) for w in (*["ha"] * 6, str(k))]
    (_, runs, _), = find_runs([" ".join(words).encode()])
    assert len(runs) == 20_000 and {(r["length"], r["period"]) for r in runs} == {(6, 1)}


def test_report(spark, odd_documents, no_documents, clashing_documents):
    rows = run_report(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r.runs_sha256 and r.collapsed_sha256 for r in rows)
    assert run_report(no_documents).count() == 0 and run_report(clashing_documents).count() == clashing_documents.count()
    given = spark.createDataFrame([(1, "so on and on and on and on and on"), (2, None), (3, "a a a a a a b b b b b b")], "doc_id long, text string")
    first, empty, tied = run_report(given).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 1, 1, 9, 2, 4500, digest("1,9,2\n"), digest("so on and"))
    assert tuple(empty) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(tied)[1:6] == (2, 0, 6, 1, 6000) and tied.collapsed_sha256 == digest("a b")
