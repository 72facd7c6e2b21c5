"""Benchmark texts inside documents, found by Wu-Manber search for many word sequences at once.

The words of the benchmark items are cut into windows. A table over pairs of words says how far the search
may jump when a pair ends at the current word: a pair that occurs in no window rules out all windows that would
cover it. Where the jump is zero, the pair that ends a window selects the windows to compare word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.workspace import read_input, ship_package

#: Bytes of item text that are searched for at a time; a larger benchmark is searched for in several blocks.
BLOCK_BYTES = 16 << 20

#: ASCII letters in lower case and digits stay, other ASCII characters part words, all others belong to words.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

_SEARCHED = (
    "struct<n_words: bigint, spans: array<struct<start: int, stop: int>>, items: array<string>>"
)


def words_of(text: bytes) -> list[bytes]:
    """The words of UTF-8 text: runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class WindowSearch:
    """Shift and suffix tables for the windows of one length."""

    def __init__(self, windows: dict[tuple, set], length: int):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict = {}
        self.ending: dict = {}
        for window in windows:
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.far), length - end)
            self.ending.setdefault(window[-self.block:], {}).setdefault(window[0], []).append((list(window), windows[window]))

    def occurrences(self, words: list) -> Iterator[tuple[int, int, set]]:
        """(start, stop, items) of every place where the words of a window stand consecutively."""
        length, far, shift, n = self.length, self.far, self.shift, len(words)
        pairs = list(zip(words, words[1:])) if self.block == 2 else [(word,) for word in words]
        back = self.block
        end = length
        while end <= n:
            jump = shift.get(pairs[end - back], far)
            if jump:
                end += jump
                continue
            start = end - length
            for window, items in self.ending[pairs[end - back]].get(words[start], ()):
                if words[start:end] == window:
                    yield start, end, items
            end += 1


def _searches(items: list[tuple[str, bytes]], width: int) -> list[WindowSearch]:
    by_length: dict[int, dict] = {}
    for item, text in items:
        words = words_of(text)
        length = min(width, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[start:start + length]), set()).add(item)
    return [WindowSearch(windows, length) for length, windows in by_length.items()]


@lru_cache(maxsize=1)
def _block_searches(block, width: int) -> list[WindowSearch]:
    return _searches(block.value, width)


def _merged_spans(spans: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(stop, merged[-1]["stop"])
        else:
            merged.append({"start": start, "stop": stop})
    return merged


def passage_finder(items: DataFrame, width: int = 10, id_col: str = "item_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES):
    """A function of a text column that finds where windows of the benchmark items occur.

    A window is `width` consecutive words of an item, or the whole item if it has fewer; items without words
    have none. The result is a struct: n_words, spans (merged, in words, stop exclusive) and items (ids as
    sorted text; an item without an id is searched for all the same, but cannot be listed). Items reach the executors in broadcast blocks of at most `block_bytes` (one item at least),
    and a task holds the tables of one block at a time, so memory stays bounded for a benchmark of any size.
    """
    spark = items.sparkSession
    ship_package(spark)
    blocks, block, size = [], [], 0
    known = items.where(F.col(text_col).isNotNull())
    for item, text in known.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        if block and size + len(text) > block_bytes:
            blocks.append(spark.sparkContext.broadcast(block))
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    if block:
        blocks.append(spark.sparkContext.broadcast(block))

    @F.arrow_udf(_SEARCHED)
    def find(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).to_pylist()
        spans: list[list] = [[] for _ in raw]
        found: list[set] = [set() for _ in raw]
        counts = [0] * len(raw)
        for number, block in enumerate(blocks or [None]):
            searches = _block_searches(block, width) if block else []
            for row, text in enumerate(raw):
                words = words_of(text or b"")
                counts[row] = len(words)
                for search in searches:
                    for start, stop, items in search.occurrences(words):
                        spans[row].append((start, stop))
                        found[row] |= items
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("items", pa.list_(pa.string()))])
        return pa.array([{"n_words": n, "spans": _merged_spans(s), "items": sorted(i - {None})} for n, s, i in zip(counts, spans, found)], kind)

    return find


def drop_contaminated(documents: DataFrame, items: DataFrame, width: int = 10, text_col: str = "text") -> DataFrame:
    """The documents in which no window of a benchmark item occurs, all columns kept; null texts stay."""
    found = passage_finder(items, width)(F.col(text_col))
    return documents.where(F.size(found["spans"]) == 0)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, in windows of ten words."""
    find = passage_finder(read_input(spark, data_dir, "benchmark"), width=10)
    searched = read_input(spark, data_dir, "documents").select("doc_id", find(F.col("text")).alias("found"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return searched.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
