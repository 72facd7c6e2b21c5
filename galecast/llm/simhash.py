"""Near duplicates: documents whose SimHash fingerprints differ in few bits, joined into groups.

A pair of fingerprints within radius r of each other agrees on at least `parts - r` of any `parts` parts of
their bits. So fingerprints are dealt out once for each choice of `parts - r` parts, and only those that agree
there are compared. A task compares them bit-sliced: bit plane p holds bit p of all its fingerprints side by
side, so one XOR of a plane with itself, shifted by d places, compares 64 pairs in that bit. Carry-save counters
add up the distances of all pairs at once, and words whose pairs all lie beyond the radius are left out of the
remaining planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.operators.components import connected_components
from galecast.workspace import ensure_checkpoint_dir, read_input, ship_package

BITS = 64
SEED = 42
#: The bits are cut into radius + EXTRA_PARTS parts; candidates agree on EXTRA_PARTS of them.
EXTRA_PARTS = 2
#: Fingerprints that one comparison holds at most from one bucket; larger buckets are cut into tiles.
TILE = 1 << 14
#: Fingerprints that a task compares at a time.
CHUNK = 1 << 17
#: Shingles hashed before their bits are added up.
SHINGLES = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of UTF-8 text over shingles of `width` words, as a signed 64-bit number.

    Words are separated by ASCII white space and A-Z are lower-cased. A text of fewer words is one shingle,
    one without words has fingerprint zero. A bit is set if more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    n = max(1, len(words) - width + 1)
    ends = starts[min(width, len(words)):]
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLES):
        hashes = [digest(line[a:b - 1], SEED) for a, b in zip(starts[at:min(n, at + SHINGLES)], ends[at:at + SHINGLES])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def _fingerprints(width: int):
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(text or b"", width) for text in texts.cast(pa.binary()).to_pylist()), pa.int64())

    return of


def near_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j < ends[i] with fingerprints that differ in `radius` bits or fewer, by distance j - i.

    `ends` holds, for each fingerprint, the end of the run of neighbours it is to be compared with.
    """
    n = len(prints)
    places = np.arange(n)
    reach = int((ends - places).max(initial=0))
    lanes = np.unpackbits(prints.astype(">u8").view(np.uint8)).reshape(n, BITS)
    words = -(-n // BITS)
    padded = np.zeros((BITS, (words + 1) * BITS), np.uint8)
    padded[:, :n] = lanes.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    counters = max(1, radius.bit_length())
    spare = (1 << counters) - 1 - radius  # counters start here, so that they overflow just beyond the radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for d in range(1, reach):
        wanted = np.zeros(words * BITS, np.uint8)
        wanted[:n] = places + d < ends
        wanted = np.packbits(wanted, bitorder="little").view("<u8")
        live = np.flatnonzero(wanted)
        wanted = wanted[live]
        count = [np.full(len(live), full if spare >> k & 1 else 0, np.uint64) for k in range(counters)]
        over = np.zeros(len(live), np.uint64)
        jump, shift = divmod(d, BITS)
        for plane in range(BITS):
            row = planes[plane]
            there = np.minimum(live + jump, words)
            other = row[there]
            if shift:
                other = other >> np.uint64(shift) | row[np.minimum(there + 1, words)] << np.uint64(BITS - shift)
            carry = row[live] ^ other
            for k in range(counters):
                count[k], carry = count[k] ^ carry, count[k] & carry
            over |= carry
            if plane % 6 == 5:
                keep = (wanted & ~over) != 0
                if not keep.all():
                    live, wanted, over, count = live[keep], wanted[keep], over[keep], [c[keep] for c in count]
                    if not len(live):
                        break
        if len(live):
            hits = np.unpackbits((wanted & ~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
            word, lane = np.nonzero(hits)
            i = live[word] * BITS + lane
            yield i, i + d


def _links(radius: int):
    def compare(prints: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        """Links that join all near pairs of each cell, one fewer than the fingerprints that they join."""
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        ends = np.repeat(np.r_[starts[1:], len(cells)], np.diff(np.r_[starts, len(cells)]))
        root = np.arange(len(prints))
        found: list[tuple[int, int]] = []
        for i, j in near_pairs(prints, ends, radius):
            apart = root[i] != root[j]
            if apart.any():
                for a, b in zip(i[apart].tolist(), j[apart].tolist()):
                    x, y = a, b
                    while root[x] != x:
                        x = root[x]
                    while root[y] != y:
                        y = root[y]
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        found.append((a, b))
                while (root[root] != root).any():
                    root = root[root]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, k]]) for k in (0, 1)], names=["src", "dst"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, cells = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            prints = np.r_[prints, batch.column(0).to_numpy(zero_copy_only=False)]
            cells = np.r_[cells, batch.column(1).to_numpy(zero_copy_only=False)]
            if len(cells) >= CHUNK:
                cut = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
                if cut:
                    yield compare(prints[:cut], cells[:cut])
                    prints, cells = prints[cut:], cells[cut:]
        if len(cells):
            yield compare(prints, cells)

    return of


def _near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that join all fingerprints (column `print`, each once) within the radius of each other."""
    parts = radius + EXTRA_PARTS
    edges = [BITS * k // parts for k in range(parts + 1)]
    masks = [sum(((1 << edges[p + 1]) - (1 << edges[p])) for p in chosen) for chosen in combinations(range(parts), EXTRA_PARTS)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)])
    dealt = prints.select("print", F.explode(keys).alias("bucket"))
    large = dealt.groupBy("bucket").count().where(F.col("count") > TILE).select("bucket", F.ceil(F.col("count") / (TILE // 2)).cast("int").alias("tiles"))
    # A large bucket is cut into tiles, and every two tiles meet in one cell; the others are one cell.
    tile = F.pmod(F.xxhash64("print", F.lit(1)), F.col("tiles")).cast("int")
    meets = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != tile),
        lambda t: F.xxhash64(F.col("bucket"), F.least(t, tile), F.greatest(t, tile)),
    )
    cells = dealt.join(large, "bucket", "left").select("print", F.explode(F.when(F.col("tiles").isNull(), F.array("bucket")).otherwise(meets)).alias("cell"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(radius), "src long, dst long")


def near_duplicates(documents: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its fingerprint and the smallest id of its group of near duplicates.

    Two texts are linked if their fingerprints over `width`-word shingles differ in `radius` bits or fewer, and
    groups follow chains of links. Columns: the id, `fingerprint` (long), `text_hash` (XXH64 of the text, null as
    empty) and `component_id`, which is null only if no row of the group has an id.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), _fingerprints(width)(text).alias("print"), F.xxhash64(text).alias("text_hash")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    joined = connected_components(_near_links(prints.select("print"), radius)).withColumnRenamed("node", "print")
    grouped = prints.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("print", "component_id")
    return rows.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "text_hash", "component_id")


def drop_near_duplicates(documents: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row for each group of near duplicates: the one with the smallest id.

    Rows without an id cannot be told apart from others of their group and stay.
    """
    groups = near_duplicates(documents, width, radius, id_col, text_col)
    extra = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("extra_id"), "text_hash").distinct()
    same = (documents[id_col] == extra["extra_id"]) & (F.xxhash64(F.coalesce(documents[text_col], F.lit(""))) == extra["text_hash"])
    return documents.join(extra, same, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, three differing bits at most."""
    groups = near_duplicates(read_input(spark, data_dir, "documents"), width=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
