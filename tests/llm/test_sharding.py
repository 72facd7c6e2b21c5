import zlib

import numpy as np

from galecast.llm import sharding
from galecast.llm.sharding import greedy_cuts, least_capacity, minimax_cuts, shard_documents


def best_largest(sizes, shards):
    """The smallest possible largest sum over all ways to cut, by dynamic programming."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    best = total.copy()
    for _ in range(shards - 1):
        best = np.array([min(max(best[j], total[i] - total[j]) for j in range(i + 1)) for i in range(len(total))])
    return int(best[-1])


def test_capacity_is_the_least_possible():
    made = np.random.default_rng(5)
    for _ in range(40):
        sizes = made.integers(1, 50, made.integers(1, 40))
        sizes[made.integers(0, len(sizes))] *= made.integers(1, 9)
        assert least_capacity(sizes, 4) == best_largest(sizes, 4)
        assert len(greedy_cuts(sizes, least_capacity(sizes, 4))) <= 3


def test_search_over_ranges_equals_search_over_all_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_DIGITS", 1)
    made = np.random.default_rng(6)
    for heavy in (1, 60):
        rows = sorted((f"{int(d):08x}", int(s)) for d, s in zip(made.choice(2**32, 700, replace=False), made.integers(1, 90, 700)))
        rows[300] = (rows[300][0], rows[300][1] * heavy * 10)
        sizes = np.array([size for _, size in rows])
        cuts = minimax_cuts(spark.createDataFrame(rows, "digest string, bytes long"), 5)
        loads = [0] * 5
        for digest, size in rows:
            loads[sum(digest >= cut for cut in cuts)] += size
        assert max(loads) == least_capacity(sizes, 5)


def test_few_ranges_are_opened_beside_a_large_group():
    made = np.random.default_rng(7)
    for share in (0.05, 0.33, 0.6):
        for at in (5, 700, 2000, 4000):
            sizes = made.poisson(1000, 4096) * 7000
            largest = np.full(4096, 20000)
            largest[at] = int(sizes.sum() * share / (1 - share))
            sizes[at] += largest[at]
            assert sharding._open_ranges(sizes, largest, np.zeros(4096, bool), 8).sum() < 8


def test_rows_sizes_and_slots(odd_documents, clashing_documents, no_documents):
    for documents in (odd_documents, clashing_documents):
        rows = shard_documents(documents, 4).collect()
        texts = {r.doc_id: r.text or "" for r in documents.where("doc_id is not null").collect()}
        assert len(rows) == documents.count()
        homes = {}
        for r in rows:
            if r.doc_id is not None:
                raw = texts[r.doc_id].encode()
                assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
                homes.setdefault(texts[r.doc_id], set()).add(r.shard)
        assert all(len(home) == 1 for home in homes.values())
        for shard in range(4):
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots)))
    assert shard_documents(no_documents).count() == 0
