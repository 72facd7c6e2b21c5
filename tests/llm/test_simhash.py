import numpy as np
import xxhash

from galecast.llm import simhash
from galecast.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_pairs


def plain_fingerprint(text, width=3):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_equal_the_plain_definition(monkeypatch):
    from tests.llm.conftest import odd_texts

    for chunk in (1 << 16, 7):
        monkeypatch.setattr(simhash, "SHINGLES", chunk)
        for text in odd_texts():
            assert fingerprint((text or "").encode(), 3) % 2**64 == plain_fingerprint(text)


def test_bit_sliced_pairs_equal_all_pairs():
    made = np.random.default_rng(3)
    for radius in (1, 2, 3, 5):
        base = made.integers(-2**63, 2**63 - 1, 12)
        prints = np.array([int(base[k % 12]) ^ sum(1 << int(b) if b < 63 else 0 for b in set(made.integers(0, 64, k % 5).tolist())) for k in range(300)], np.int64)
        ends = np.repeat([110, 111, 300], [110, 1, 189])
        found = {(int(a), int(b)) for i, j in near_pairs(prints, ends, radius) for a, b in zip(i, j)}
        distance = lambda a, b: ((int(prints[a]) ^ int(prints[b])) % 2**64).bit_count()
        assert found == {(a, b) for a in range(300) for b in range(a + 1, int(ends[a])) if distance(a, b) <= radius}


def check_groups(documents):
    rows = near_duplicates(documents).collect()
    source = documents.collect()
    prints = [plain_fingerprint(r.text) for r in source]
    groups = plain_groups(prints)
    least = {}
    for r, g in zip(source, groups):
        if r.doc_id is not None:
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    expected = sorted(((r.doc_id, p, least.get(g)) for r, p, g in zip(source, prints, groups)), key=str)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows), key=str) == expected


def test_groups_equal_all_pairs_also_in_tiles(spark, odd_documents, clashing_documents, no_documents, monkeypatch):
    from tests.llm.conftest import words

    check_groups(odd_documents)
    check_groups(clashing_documents)
    assert near_duplicates(no_documents).count() == 0
    many = spark.createDataFrame([(k, words(k % 6, 200) + " w" * (k % 11)) for k in range(120)], "doc_id long, text string")
    check_groups(many)
    monkeypatch.setattr(simhash, "TILE", 4)
    check_groups(many)


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    wanted = {r.component_id for r in near_duplicates(odd_documents).collect() if r.component_id is not None}
    assert {i for i in ids if i is not None} == wanted and ids.count(None) == 2
    assert drop_near_duplicates(no_documents).count() == 0
