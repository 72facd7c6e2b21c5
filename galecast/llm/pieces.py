"""SentencePiece segmentation: the n best ways to cut a text into pieces of a vocabulary, and back to text.

A forward Viterbi pass over the lattice of pieces scores the best way to reach each place. An A* search then
runs backwards from the end; the forward scores are exact bounds for what is left, so it reaches the start once
for each wanted segmentation and never opens a path that none of them needs.

Where no piece of the vocabulary spans a word end, the lattice of a text is a chain of the lattices of its words.
The best way through each distinct word is remembered, and the n best segmentations of the whole text differ from
the best one only in the n - 1 words whose second choice costs least; those are searched for their n best.

The ids restore every text, but a model that was made by merging pieces has ranks and no probabilities. Its pieces get
estimated ones here, so the best segmentation may differ from the one that the model's own tokenizer gives. A language
model trained with that tokenizer expects the latter.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.workspace import read_input, ship_package

#: What a byte costs more than the rarest piece, for characters that the vocabulary lacks.
BYTE_COST = 4.0
#: Words that a Python worker remembers, and letters that it works on at a time.
REMEMBERED, LETTERS = 80_000, 1 << 17
#: Letters of each word through which all words are searched at once.
TOGETHER = 64
#: Parts the words of a list; no text has this code point as a character.
WORD_END = "\uffff"

_ENCODED = "struct<score: double, ids: array<int>, alternatives: array<struct<score: double, edits: array<struct<start: int, stop: int, ids: array<int>>>>>, restored: boolean>"
_EDIT = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ALTERNATIVE = pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))])
_CODED = pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int32())), ("alternatives", pa.list_(_ALTERNATIVE)), ("restored", pa.bool_())])


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _portions(sizes: np.ndarray) -> list[slice]:
    """Neighbours with about LETTERS in total each, or a single larger one."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // LETTERS)) + 1
    return [slice(a, b) for a, b in pairwise([0, *cuts.tolist(), len(sizes)]) if a < b]


def _n_bytes(codes: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of characters."""
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)


def _alike(inside: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Indices of arcs with equal place in their word and equal size, by place, for the first TOGETHER places."""
    for some in _grouped(inside)[:TOGETHER]:
        for same in _grouped(size[some]):
            if len(same):
                yield some[same]


def _grouped(keys: np.ndarray) -> list[np.ndarray]:
    """The indices of each key from 0 on."""
    return np.split(np.argsort(keys, kind="stable"), np.cumsum(np.bincount(keys))[:-1])


def cheapest_choices(losses: list[list[float]], wanted: int) -> list[tuple[float, tuple]]:
    """The (loss, choices) of the cheapest ways to choose one loss from each list; all lists ascend from 0.

    The search goes best first: each way leads to those that take the next choice at its last change or after it.
    """
    found, waiting = [], [(0.0, (0,) * len(losses), 0)]
    while waiting and len(found) < wanted:
        loss, way, last = heapq.heappop(waiting)
        found.append((loss, way))
        for at in range(last, len(losses)):
            if way[at] + 1 < len(losses[at]):
                longer = (*way[:at], way[at] + 1, *way[at + 1:])
                heapq.heappush(waiting, (sum(some[c] for some, c in zip(losses, longer)), longer, at))
    return found


class PieceLattice:
    """The vocabulary of a SentencePiece model with a log probability for each piece.

    Unigram models carry log probabilities. Models made by merging carry ranks instead; by Zipf's law the piece
    of rank r then has probability in proportion to 1 / (r + 1).
    """

    def __init__(self, model: bytes, n_best: int = 1):
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        self.bytes = {int(loaded.id_to_piece(i)[3:5], 16): i for i in ids if loaded.is_byte(i)}
        usual = [i for i in ids if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i))]
        scores = {i: loaded.get_score(i) for i in usual}
        ranked = sorted(usual, key=lambda i: (-scores[i], i))
        if all(float(score).is_integer() for score in scores.values()):
            total = math.log(math.log(len(ranked) + 1) + 0.5772)
            scores = {i: -math.log(rank + 1) - total for rank, i in enumerate(ranked, 1)}
        self.pieces = {loaded.id_to_piece(i).replace("▁", " "): (i, scores[i]) for i in usual}
        self.longest = max(map(len, self.pieces), default=1)
        self.byte_score = min(scores.values(), default=0.0) - BYTE_COST
        texts = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            texts[i] = piece.encode()
        for value, i in self.bytes.items():
            texts[i] = bytes([value])
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_sizes = np.array([len(text) for text in texts])
        self.text_begins = np.cumsum(self.text_sizes) - self.text_sizes
        self.spanning = any(re.search("[^ ] ", piece) for piece in self.pieces)
        self.n_best = n_best
        self._index_beginnings(scores)
        self._forget()

    def _index_beginnings(self, scores: dict) -> None:
        """Number all beginnings of pieces, so that many places of a text can follow their letters at once."""
        numbers = {"": 0}
        for piece in self.pieces:
            for stop in range(1, len(piece) + 1):
                numbers.setdefault(piece[:stop], len(numbers))
        letters = {letter: k for k, letter in enumerate(sorted(set("".join(self.pieces)) - {WORD_END}), 1)}
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(letter) for letter in letters]] = list(letters.values())
        self.n_letters = len(letters) + 1
        #: Beginning number k + 1 is the k-th of these pairs of a shorter beginning and its next letter.
        self.longer = pd.Index([numbers[text[:-1]] * self.n_letters + letters.get(text[-1], 0) for text in numbers if text], dtype="int64")
        self.piece_at = np.array([self.pieces.get(text, (-1, 0))[0] + 1 for text in numbers], np.int32)
        self.gains = np.zeros(len(self.text_sizes) + 1)
        self.gains[[i + 1 for i in scores]] = list(scores.values())

    def _forget(self) -> None:
        self.searched: dict = {}  # word -> its n best segmentations
        self.known: dict = {}  # word -> its place in the following arrays
        self.scores, self.losses = np.empty(0), np.empty(0)
        self.begins, self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def search(self, text: str) -> tuple[tuple[float, bytes], ...]:
        """The n best segmentations of one part, best first, with ids packed as 32-bit numbers."""
        size, longest, pieces = len(text), self.longest, self.pieces
        arcs: list = [None]  # for each place the (score from the start, start, ids) of the pieces that end there
        ahead = [0.0]
        for end in range(1, size + 1):
            here = []
            for start in range(end - longest if end > longest else 0, end):
                if (piece := pieces.get(text[start:end])) is not None:
                    here.append((ahead[start] + piece[1], start, piece[0]))
            if not here or here[-1][1] != end - 1:  # a character that is no piece becomes its bytes
                raw = text[end - 1].encode()
                here.append((ahead[end - 1] + self.byte_score * len(raw), end - 1, tuple(self.bytes[b] for b in raw)))
            arcs.append(here)
            ahead.append(max(here)[0])
        # An agenda entry is a path from the end back to `place` that goes on with the place's arc number `rank`.
        # Arcs are ranked by exact scores, so after that the first arcs lead to the start at no further loss.
        found: list = []
        ranked: dict = {}
        agenda: list = [(0.0, 0, size, 0, None)]
        pushed = 0
        while agenda and len(found) < self.n_best:
            loss, _, place, rank, path = heapq.heappop(agenda)
            total = loss
            while place:
                ways = ranked.get(place) or ranked.setdefault(place, sorted(arcs[place], key=lambda arc: (-arc[0], arc[1])))
                if rank + 1 < len(ways):
                    pushed += 1
                    heapq.heappush(agenda, (total + ways[rank][0] - ways[rank + 1][0], pushed, place, rank + 1, path))
                _, place, ids = ways[rank]
                path = (ids, path)
                rank = 0
            ids = array("i")
            while path:
                piece, path = path
                ids.append(piece) if type(piece) is int else ids.extend(piece)
            found.append((ahead[size] - loss, ids.tobytes()))
        return tuple(found)

    def _arcs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, size, id + 1) of all pieces in a text, by start; a character that is no piece has minus its code."""
        letters = np.r_[self.letter[codes], np.zeros(self.longest, np.int32)].astype(np.int64)
        found = []
        for first in range(0, len(codes), LETTERS):
            part = codes[first:first + LETTERS]
            arcs = np.zeros((len(part), self.longest), np.int32)
            places, beginning = np.arange(len(part)), np.zeros(len(part), np.int64)
            for size in range(self.longest):
                beginning = self.longer.get_indexer(beginning * self.n_letters + letters[first + size + places]) + 1
                places, beginning = places[beginning > 0], beginning[beginning > 0]
                arcs[places, size] = self.piece_at[beginning]
            arcs[:, 0] = np.where(arcs[:, 0] == 0, -part, arcs[:, 0])
            start, size = np.nonzero(arcs)
            found.append(((start + first).astype(np.int32), (size + 1).astype(np.int16), arcs[start, size]))
        return tuple(map(np.concatenate, zip(*found)))

    def _learn(self, words: list[str]) -> None:
        """Find the best segmentation of each word, and what the second choice costs more."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        stops = np.cumsum(lengths + 1) - 1
        codes = np.frombuffer("".join([f" {word}{WORD_END}" for word in words]).encode("utf-32-le"), np.int32)
        start, size, piece = self._arcs(codes)
        inside = np.minimum(np.arange(len(codes)) - np.repeat(stops - lengths, lengths + 1), TOGETHER).astype(np.int16)[start]
        gain = self.gains[np.maximum(piece, 0)]
        unknown = np.flatnonzero(piece <= 0)
        gain[unknown] = self.byte_score * _n_bytes(-piece[unknown])
        best, second = (np.full(len(codes) + 1, -math.inf) for _ in range(2))
        begin, chosen = (np.zeros(len(codes) + 1, np.int32) for _ in range(2))
        best[stops - lengths] = 0.0  # what goes on from the end of the word before cannot beat this
        # Pieces of one size at the same place of different words end at different places, so they go on together.
        for arcs in _alike(inside, size):
            place = start[arcs]
            stop, score = place + size[arcs[0]], best[place] + gain[arcs]
            before = best[stop]
            second[stop] = np.maximum(second[stop], np.minimum(before, score))
            better = score > before
            stop = stop[better]
            best[stop], begin[stop], chosen[stop] = score[better], place[better], piece[arcs[better]]
        for arc in np.flatnonzero(inside >= TOGETHER).tolist():  # the rest of very long words
            place, stop = start[arc], start[arc] + size[arc]
            score = best[place] + gain[arc]
            if score > best[stop]:
                second[stop], best[stop], begin[stop], chosen[stop] = best[stop], score, place, piece[arc]
            elif score > second[stop]:
                second[stop] = score
        used, place, first = np.zeros(len(codes) + 1, bool), stops, stops - lengths
        while len(place):
            used[place] = True
            place = begin[place]
            place, first = place[place > first], first[place > first]
        cuts = np.flatnonzero(used)
        heads = np.r_[0, np.searchsorted(cuts, stops[:-1], side="right")]
        piece = chosen[cuts]
        n_ids = np.where(piece > 0, 1, _n_bytes(-piece))
        ids, at = np.repeat(piece - 1, n_ids), np.cumsum(n_ids) - n_ids
        for cut in np.flatnonzero(piece <= 0).tolist():
            ids[at[cut]:at[cut] + n_ids[cut]] = [self.bytes[b] for b in chr(-piece[cut]).encode()]
        sizes = np.add.reduceat(n_ids, heads)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.begins = np.r_[self.begins, len(self.ids) + np.cumsum(sizes) - sizes]
        self.sizes = np.r_[self.sizes, sizes]
        self.scores = np.r_[self.scores, best[stops]]
        # The second choice leaves the best path at the place where another arc costs least.
        self.losses = np.r_[self.losses, np.minimum.reduceat(best[cuts] - second[cuts], heads)]
        self.ids = np.r_[self.ids, ids]

    def _words(self, text: str) -> list[str]:
        """The parts of a text whose lattices are independent, each without the space that it begins with."""
        if not text or self.spanning:
            return [text] if text else []
        return text.split(" ") if "  " not in text and text[0] != " " else [part[1:] for part in re.findall(" +[^ ]*", " " + text)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """Best segmentations: scores, where each text's ids end, and all ids; then the next n - 1 as edits of it, best first."""
        split = [self._words(text) for text in texts]
        words = list(chain.from_iterable(split))
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = set(words)
        new = list(new)
        for some in _portions(np.fromiter(map(len, new), np.int64, len(new)) + 2):
            self._learn(new[some])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        scores = np.bincount(np.repeat(np.arange(len(texts)), counts), self.scores[at], len(texts))
        sizes, losses = self.sizes[at], self.losses[at]
        places = np.r_[0, np.cumsum(sizes)]
        ends = np.cumsum(counts)
        others = []
        for text, (first, last) in enumerate(zip((ends - counts).tolist(), ends.tolist())):
            begins = places[first:last + 1] - places[first]
            others.append(self._others(split[text], scores[text], losses[first:last], begins) if self.n_best > 1 else [])
        return scores, places[ends], self.ids[_runs(self.begins[at], sizes)], others

    def _others(self, words: list[str], score: float, losses: np.ndarray, begins: np.ndarray) -> list[dict]:
        """The next best segmentations of a text; its words' ids start at `begins`."""
        cheapest = np.argsort(losses, kind="stable")[:self.n_best - 1].tolist()
        open_to_change = sorted(i for i in cheapest if losses[i] < math.inf)
        choices = {i: self.searched.get(words[i]) or self.searched.setdefault(words[i], self.search(" " + words[i])) for i in open_to_change}
        others = []
        for loss, choice in cheapest_choices([[choices[i][0][0] - score for score, *_ in choices[i]] for i in open_to_change], self.n_best)[1:]:
            edits = [{"start": int(begins[i]), "stop": int(begins[i + 1]), "ids": np.frombuffer(choices[i][c][1], np.int32)}
                     for i, c in zip(open_to_change, choice) if c]
            others.append({"score": score - loss, "edits": edits})
        return others

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[str]:
        """The texts of segmentations, whose ids end at `ends`; bytes that form no character are replaced by U+FFFD."""
        starts = np.r_[0, ends[:-1]]
        for some in _portions(ends - starts):
            part = ids[starts[some][0]:ends[some][-1]]
            sizes = self.text_sizes[part]
            raw = self.text_bytes[_runs(self.text_begins[part], sizes)].tobytes()
            places = np.r_[0, np.cumsum(sizes)][np.r_[0, ends[some] - starts[some][0]]].tolist()
            yield from (raw[start + 1:stop].decode(errors="replace") for start, stop in pairwise(places))


@lru_cache(maxsize=1)
def _lattice(model: bytes, n_best: int) -> PieceLattice:
    """One lattice for each Python worker; later jobs with the same model go on with the words it has learnt."""
    return PieceLattice(model, n_best)


class PieceCodec:
    """Encodes and decodes text columns with one SentencePiece model.

    `model` is the content of the model file, which the caller reads; it is sent to each executor once.
    """

    def __init__(self, spark: SparkSession, model: bytes, n_best: int = 1):
        ship_package(spark)
        sent = spark.sparkContext.broadcast(model)

        def coded(texts: list[str]) -> pa.Array:
            lattice = _lattice(sent.value, n_best)
            scores, ends, ids, others = lattice.encode(texts)
            restored = [text == back for text, back in zip(texts, lattice.decode(ids, ends))]
            best = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))
            return pa.StructArray.from_arrays([pa.array(scores), best, pa.array(others, pa.list_(_ALTERNATIVE)), pa.array(restored, pa.bool_())], ["score", "ids", "alternatives", "restored"])

        @F.arrow_udf(_ENCODED)
        def encode(texts: pa.Array) -> pa.Array:
            sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
            parts = [coded([text or "" for text in texts[some].to_pylist()]) for some in _portions(sizes)]
            return pa.concat_arrays(parts) if parts else pa.array([], _CODED)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            offsets = ids.offsets.to_numpy()
            flat = ids.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
            return pa.array(_lattice(sent.value, n_best).decode(flat, offsets[1:] - offsets[0]), pa.string())

        #: text -> struct of score, ids (best segmentation), alternatives, and restored: whether the ids give the text
        #: back, which is checked in the same process to save memory; a null text counts as empty.
        self.encode = encode
        #: ids -> text
        self.decode = decode


def edited(ids, edits):
    """The ids of an alternative: the best segmentation with the edits of the alternative made, last one first."""
    def splice(done, edit):
        head = F.slice(done, F.lit(1), edit["start"])
        return F.concat(head, edit["ids"], F.slice(done, edit["stop"] + 1, F.size(done)))

    return F.aggregate(F.reverse(edits), ids, splice)


def encode_documents(documents: DataFrame, model: bytes, n_best: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, its next best segmentations, and whether the ids give the text back exactly."""
    codec = PieceCodec(documents.sparkSession, model, n_best)
    coded = documents.select(F.col(id_col), codec.encode(F.col(text_col)).alias("_coded"))
    return coded.select(
        id_col, F.size("_coded.ids").cast("long").alias("n_tokens"), "_coded.score", "_coded.ids", "_coded.alternatives", "_coded.restored"
    )


def read_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file, by default `piece_bpe_32k.model` in the folder TOKENIZER_DIR."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document."""
    return encode_documents(read_input(spark, data_dir, "documents"), read_model(), n_best=3)
