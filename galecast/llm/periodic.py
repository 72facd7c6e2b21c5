"""Stretches of text that repeat with a period, such as a phrase or a table row said over and over.

A run is a stretch of consecutive words in which words one period apart are identical, taken as far as it goes on
either side. Each run shows up as a maximal pair: the same words stand at its start and one period later, and they
go on equally until the run ends, with other words before and after them. So runs need no search for their ends.
The suffixes of a text are sorted, and the tree of their common beginnings is walked from the deepest node up. A node
knows the places where its words stand, in order, and the class of each place: the word to its left. When two children
meet, each place of the smaller one is compared with its neighbours in the larger one only, if their classes differ and
they lie near enough. Where an overlapping repeat has further occurrences in between, the neighbours show its
shortest period, so no run is lost.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.workspace import ship_package

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are searched at a time; a longer text is searched alone.
PORTION = 300_000

_FOUND = "struct<words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _suffix_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all places by their next 1, 2, 4, ... words within their text, until no two places are alike."""
    n = len(words)
    active, rank, width = np.arange(n), np.zeros(n, np.int64), 0
    second = words
    levels = []
    while len(active):
        key = rank[active] * (n + 1) + second
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        first, at = rank[active], np.arange(len(active))
        opens = np.r_[True, key[1:] != key[:-1]]
        base = np.maximum.accumulate(np.where(np.r_[True, first[1:] != first[:-1]], at, 0))
        rank = rank.copy()
        rank[active] = first + np.maximum.accumulate(np.where(opens, at, 0)) - base
        levels.append(rank.astype(np.int32))
        active = active[~(opens & np.r_[opens[1:], True])]
        width = 2 * width or 1
        after = active + width
        second = np.where(after < ends[active], rank[np.minimum(after, n - 1)] + 1, 0)
    return levels


def _common(levels: list[np.ndarray], ends: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words follow alike at the places `left` and `right`."""
    size, last = np.zeros(len(left), np.int64), len(ends) - 1
    for level in reversed(range(len(levels))):
        a, b = left + size, right + size
        inside = (a < ends[left]) & (b < ends[right])
        size += (inside & (levels[level][np.minimum(a, last)] == levels[level][np.minimum(b, last)])).astype(np.int64) << level
    return size


def _maximal_pairs(places: list[int], shared: list[int], before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(place, distance, common words) of near maximal pairs; shared[i] words are common to places i - 1 and i."""

    def join(some: list[int], more: list[int], depth: int) -> list[int]:
        small, large = sorted((some, more), key=len)
        for place in small:
            at = bisect(large, place)
            for other in large[max(at - 1, 0):at + 1]:
                if (LEAST_PERIODS - 1) * abs(place - other) <= depth and before[place] != before[other]:
                    pairs.append((min(place, other), abs(place - other), depth))
        if len(small) > 8:
            return sorted(large + small)
        for place in small:
            insort(large, place)
        return large

    pairs: list = []
    nodes: list = []
    for place, depth in chain(zip(places, shared), [(None, 0)]):
        while len(nodes) > 1 and nodes[-1][1] >= depth:
            inner, inner_depth = nodes.pop()
            nodes[-1][0] = join(nodes[-1][0], inner, inner_depth)
        nodes.append([[place], depth])
        yield from pairs
        pairs.clear()


def runs_of(words: np.ndarray, starts: np.ndarray) -> dict[tuple[int, int], int]:
    """{(start, length): shortest period} of all runs; words are numbers, and texts begin at the places `starts`."""
    n = len(words)
    sizes = np.diff(np.r_[starts, n])
    ends, text = np.repeat(starts + sizes, sizes), np.repeat(np.arange(len(starts)), sizes)
    alike = np.unique(text * (int(words.max(initial=0)) + 1) + words, return_inverse=True)[1]
    levels = _suffix_ranks(alike, ends)
    # A run of p-word periods repeats at least 3 p words, and 6 - p: so 5 words or more.
    least = LEAST_WORDS - 1
    if len(levels) <= 2:
        return {}
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    pairs = np.flatnonzero(levels[2][order[1:]] == levels[2][order[:-1]]) + 1
    depths = _common(levels, ends, order[pairs - 1], order[pairs])
    pairs, depths = pairs[depths >= least], depths[depths >= least]
    if not len(pairs):
        return {}
    before = np.r_[-1, words[:-1]]
    before[starts[sizes > 0]] = -1
    first = np.flatnonzero(np.r_[True, np.diff(pairs) > 1])  # each group of neighbours is the top of one tree
    found: dict = {}
    for lo, hi in zip(first, np.r_[first[1:], len(pairs)]):
        places = order[pairs[lo] - 1:pairs[hi - 1] + 1]
        classes = before[places]
        if (classes == classes[0]).all() or (LEAST_PERIODS - 1) * np.diff(np.sort(places)).min() > depths[lo:hi].max():
            continue
        for place, period, depth in _maximal_pairs(places.tolist(), [0, *depths[lo:hi].tolist()], before):
            run = place, depth + period
            if run[1] >= LEAST_WORDS:
                found[run] = min(period, found.get(run, period))
    return found


def find_runs(texts: list[bytes | None]) -> list[tuple[int, list[dict], bytes]]:
    """For each text: its number of words, its runs by start and period, and the text with one period left of each run."""
    rows = [(text or b"").split() for text in texts]  # bytes are split at ASCII white space only
    numbers = {word: k for k, word in enumerate(set(chain.from_iterable(rows)))}
    sizes = [len(row) for row in rows]
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(rows)), np.int64, sum(sizes))
    starts = np.r_[0, np.cumsum(sizes)[:-1]].astype(np.int64)
    runs: list[list] = [[] for _ in rows]
    for (start, length), period in runs_of(words, starts).items():
        at = int(np.searchsorted(starts, start, "right")) - 1
        runs[at].append((start - int(starts[at]), period, length))
    result = []
    for row, found in zip(rows, runs):
        size = len(row)
        if found:
            found.sort()
            keep = np.ones(size, bool)
            for start, period, length in found:
                keep[start + period:start + length] = False
            row = [row[at] for at in np.flatnonzero(keep)]
        result.append((size, [{"start": s, "length": n, "period": p} for s, p, n in found], b" ".join(row)))
    return result


def _portions(texts: pa.Array) -> Iterator[list]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or b"") // 6
        if size >= PORTION:
            yield part
            part, size = [], 0
    if part:
        yield part


def periodic_runs(spark: SparkSession, text: Column) -> Column:
    """Words, runs and collapsed text of a text column, as one struct; a null text counts as empty.

    Words are separated by ASCII white space. `runs` lists start, length and period in words, by start and then
    period. `collapsed` holds the words that remain when each run keeps its first period only, joined by one space.
    """
    ship_package(spark)

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        sizes, runs, collapsed = [], [], []
        for part in _portions(texts):
            found = find_runs(part)
            sizes.append(pa.array([row[0] for row in found], pa.int64()))
            runs.append(pa.array([row[1] for row in found], _RUNS_ARROW))
            collapsed.append(pa.array([row[2] for row in found], pa.binary()).cast(pa.string()))
        whole = [pa.concat_arrays(column) for column in (sizes, runs, collapsed)]
        return pa.StructArray.from_arrays(whole, ["words", "runs", "collapsed"])

    return find(text.cast("binary"))


def run_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: how many runs it has, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the shortest period. Without a run the four columns of the
    longest run are null. Rows that repeat an id are reported one by one; other columns are left out.
    """
    found = documents.select(F.col(id_col), periodic_runs(documents.sparkSession, F.col(text_col)).alias("found"))
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("least"))))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    report = found.select(
        id_col,
        F.size("found.runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = F.col("longest.length"), -F.col("longest.least")
    return report.select(
        id_col, "n_runs", (-F.col("longest.back")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
