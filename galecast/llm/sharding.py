"""Shards of near equal bytes that never split copies of a text.

Equal texts form a group that stays together, and groups are ordered by the digest of their text. The smallest
shard capacity for which one greedy pass over the groups needs no more than the wanted number of shards is found by
binary search; the cuts of that pass are the shards. The search never sees all groups: it first works on the sums of
digest ranges, which narrows the places that a cut can have to a few ranges, and then reads the groups of those only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.workspace import ensure_checkpoint_dir, read_input

#: Hexadecimal digits of the digest that name a range; each further look uses as many more.
RANGE_DIGITS = 3
#: Cells in which the rows of a shard are numbered.
CELLS = 1024


def greedy_cuts(sizes: np.ndarray, capacity: int) -> list[int]:
    """Where a new shard starts if each takes as many of the ordered sizes as its capacity allows."""
    ends = np.cumsum(sizes)
    cuts, at = [], 0
    while at < len(sizes):
        before = int(ends[at - 1]) if at else 0
        at = int(np.searchsorted(ends, before + capacity, side="right"))
        cuts.append(at)
    return cuts[:-1]


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which the ordered sizes fit into so many shards."""
    if not len(sizes):
        return 0
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _furthest(ends: np.ndarray, alone: np.ndarray, capacity: int, shards: int) -> list[int]:
    """The bytes up to the end of each shard at most, if ranges could be cut anywhere but groups that stand alone not."""
    reached, at_most = 0, []
    for _ in range(shards):
        at = int(np.searchsorted(ends, reached + capacity, side="right"))
        reached = reached + capacity if at == len(ends) or not alone[at] else int(ends[at - 1]) if at else 0
        at_most.append(reached)
    return at_most


def _open_ranges(sizes: np.ndarray, largest: np.ndarray, alone: np.ndarray, shards: int) -> np.ndarray:
    """Which ranges to look into next, shards - 1 at most; alone marks those of a single group.

    No partition has a lower capacity than the least one that would do if ranges could be cut anywhere. The ranges
    that it cuts are open; if it cuts none, whole ranges reach that capacity, so it is the best.
    """
    ends = np.cumsum(sizes)
    low, high = max(int(largest.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _furthest(ends, alone, middle, shards)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    marked = np.zeros(len(sizes), bool)
    for reached in _furthest(ends, alone, low, shards):
        at = int(np.searchsorted(ends, reached, side="right"))
        if at < len(ends) and reached > ends[at] - sizes[at]:
            marked[at] = True
    return marked


def minimax_cuts(groups: DataFrame, shards: int) -> list[str]:
    """First digests of all shards but the first, for groups (digest, bytes) in the order of their digests.

    The largest shard is as small as whole groups allow. The driver holds the sums of 16**RANGE_DIGITS ranges at
    first and then, look by look, splits the ranges, fewer than shards, that a cut falls into.
    """
    def summed(rows: DataFrame, digits: int) -> list:
        by_range = rows.groupBy(F.substring("digest", 1, digits).alias("range"))
        found = by_range.agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"), F.count("*").alias("n")).collect()
        return [(row["range"], row["bytes"], row["largest"], row["n"]) for row in found]

    ranges = sorted(summed(groups, RANGE_DIGITS))
    while ranges:
        sizes, largest, number = (np.array([row[k] for row in ranges], np.int64) for k in (1, 2, 3))
        marked = _open_ranges(sizes, largest, number == 1, shards)
        if not marked.any():
            break
        split = [row[0] for row, more in zip(ranges, marked) if more]
        ranges = [row for row, more in zip(ranges, marked) if not more]
        for length in {*map(len, split)}:
            inside = groups.where(F.substring("digest", 1, length).isin([name for name in split if len(name) == length]))
            ranges += summed(inside, length + RANGE_DIGITS)
        ranges.sort()
    sizes = np.array([row[1] for row in ranges], np.int64)
    return [ranges[at][0] for at in greedy_cuts(sizes, least_capacity(sizes, shards))]


def shard_documents(documents: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its shard (0 to shards - 1) and its slot there, gapless from 0.

    A row's size is its UTF-8 bytes plus one; a null text has no bytes and forms a group with empty texts. Further
    columns: size, text_crc32. Repeated rows get slots of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"), F.sha2(text, 256).alias("digest"),
    ).checkpoint()
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes")).checkpoint()
    starts = minimax_cuts(groups, shards)
    shard = sum(((F.col("digest") >= start).cast("int") for start in starts), F.lit(0))
    # Slots count through the cells of a shard; ids spread a large group of copies over all of them.
    placed = rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64("id", "digest"), F.lit(CELLS)).cast("int"))
    filled = sorted((row["shard"], row["cell"], row["n"]) for row in placed.groupBy("shard", "cell").agg(F.count("*").alias("n")).collect())
    before, first = {}, []
    for number, cell, n in filled:  # shards * CELLS entries at most
        first.append((number, cell, before.get(number, 0)))
        before[number] = before.get(number, 0) + n
    offsets = F.broadcast(documents.sparkSession.createDataFrame(first, "shard int, cell int, before long"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "digest"))
    numbered = placed.withColumn("place", inside).join(offsets, ["shard", "cell"])
    return numbered.select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = shard_documents(read_input(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
