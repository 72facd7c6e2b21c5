import itertools
import math

import numpy as np

from galecast.llm.pieces import PieceLattice, edited, encode_documents, read_model


def all_ways(lattice, text):
    """Scores of every segmentation of a short text, by trying all cuts."""
    if not text:
        return [(0.0, ())]
    ways = []
    for size in range(1, len(text) + 1):
        piece = lattice.pieces.get(text[:size])
        options = [((piece[0],), piece[1])] if piece else []
        if size == 1 and not piece:
            options = [(tuple(lattice.bytes[b] for b in text[0].encode()), lattice.byte_score * len(text[0].encode()))]
        ways += [(score + more, ids + rest) for ids, score in options for more, rest in all_ways(lattice, text[size:])]
    return ways


def spliced(ids, edits):
    for edit in reversed(edits):
        ids = ids[:edit["start"]] + list(edit["ids"]) + ids[edit["stop"]:]
    return ids


def test_best_segmentations_equal_trying_all_cuts():
    for n, text in itertools.product((1, 2, 4), ["hello", "a b", "on the way", "…x é", " ", "▁ \n", "aaaaaaa", "  a  a "]):
        lattice = PieceLattice(read_model(), n)
        [score], ends, ids, [others] = lattice.encode([text])
        best = ids.tolist()
        scores = sorted((way for way in all_ways(lattice, " " + text)), reverse=True)
        found = [(score, best)] + [(o["score"], spliced(best, o["edits"])) for o in others]
        assert len(found) == min(n, len(scores))
        assert all(math.isclose(a[0], b[0]) for a, b in zip(found, scores))
        assert all(any(tuple(ids) == way and math.isclose(s, t) for t, way in scores) for s, ids in found)
        assert len({tuple(ids) for _, ids in found}) == len(found)
        assert all(list(lattice.decode(np.array(ids), np.array([len(ids)]))) == [text] for _, ids in found)


def test_texts_encoded_together_equal_texts_encoded_alone(odd_documents):
    texts = [row.text or "" for row in odd_documents.select("text").collect()] + ["ab" * 300 + "\uffff" + "é" * 99]
    together = PieceLattice(read_model(), 2)
    for _ in range(2):  # the second time all words are known
        scores, ends, ids, others = together.encode(texts)
        for k, text in enumerate(texts):
            [score], [end], alone, [other] = PieceLattice(read_model(), 2).encode([text]) if k % 5 == 0 else together.encode([text])
            assert math.isclose(score, scores[k]) and ids[ends[k] - end:ends[k]].tolist() == alone.tolist()
            assert [o["score"] for o in other] == [o["score"] for o in others[k]]
        assert list(together.decode(ids, ends)) == texts


def test_very_long_words_are_cut_as_well_as_short_ones():
    lattice = PieceLattice(read_model(), 1)
    word = "theringation" * 40
    [score], _, ids, _ = lattice.encode([word])
    [(searched, packed)] = lattice.search(" " + word)
    assert math.isclose(score, searched) and ids.tolist() == np.frombuffer(packed, np.int32).tolist()


def test_documents_come_back_exactly(odd_documents, clashing_documents, no_documents):
    for documents in (odd_documents, clashing_documents):
        rows = encode_documents(documents, read_model(), 3)
        assert rows.where("not restored").isEmpty() and rows.count() == documents.count()
    assert rows.where("n_tokens = 0").count() == odd_documents.where("coalesce(text, '') = ''").count()
    wider = rows.where("size(alternatives) = 2").select("ids", "alternatives", edited(rows.ids, rows.alternatives[1]["edits"]).alias("other")).collect()
    assert wider and all(r.other == spliced(r.ids, r.alternatives[1]["edits"]) for r in wider)
    assert encode_documents(no_documents, read_model()).count() == 0
