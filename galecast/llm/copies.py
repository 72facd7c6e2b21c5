"""Exact duplicates, found by Grace hash partitioning with complete comparison of the texts.

Spark first deals the rows out by the digest of their text. Each task then merges equal texts in an
open-addressing table of bounded size; texts that no longer fit go to spill files, split by further bits
of the digest, and each file is worked off the same way until everything has fitted. The same merge runs
once on the rows as they are read, so that a text repeated in a third of all rows crosses the network once
for each input partition, not once for each row.

Texts are equal when they are identical character by character; a null text counts as empty.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galecast.workspace import read_input, ship_package

#: Bytes of text that one table holds before it spills.
TABLE_BYTES = 16 << 20
#: Spill files of one level.
FANOUT = 16
#: Bytes of text in one output batch.
BATCH_BYTES = 4 << 20
#: Rows that are unpacked from a batch at a time.
PART = 500


def merge_copies(records: Iterable[tuple], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[list]:
    """One [digest, text, rank, row, copies] for each distinct text of `records`, which have the same fields.

    Of equal texts the row of the highest rank stays and the copies add up. Memory holds `table_bytes`
    of distinct text (one text at least), however many records there are.
    """
    slots: list = [None] * 1024
    used = held = 0
    spills: list = []
    for digest, text, rank, row, copies in records:
        at = int.from_bytes(digest[:8], "big") % len(slots)
        while (entry := slots[at]) is not None and (entry[0] != digest or entry[1] != text):
            at = (at + 1) % len(slots)
        if entry is not None:
            entry[4] += copies
            if rank > entry[2]:
                entry[2:4] = rank, row
        elif not used or not spills and held + len(text) <= table_bytes:
            slots[at] = [digest, text, rank, row, copies]
            used, held = used + 1, held + len(text)
            if 2 * used > len(slots):
                slots = _larger(slots)
        else:
            spills = spills or [tempfile.TemporaryFile() for _ in range(FANOUT)]
            pickle.dump((digest, text, rank, row, copies), spills[digest[8 + level % 24] % FANOUT])
    yield from (entry for entry in slots if entry is not None)
    del slots
    for file in spills:
        file.seek(0)
        yield from merge_copies(_read_back(file), table_bytes, level + 1)
        file.close()


def _larger(slots: list) -> list:
    wider: list = [None] * (2 * len(slots))
    for entry in slots:
        if entry is not None:
            at = int.from_bytes(entry[0][:8], "big") % len(wider)
            while wider[at] is not None:
                at = (at + 1) % len(wider)
            wider[at] = entry
    return wider


def _read_back(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None

    def records():
        nonlocal schema
        for batch in batches:
            schema = batch.schema
            for at in range(0, len(batch), PART):
                for digest, text, rank, row, copies in zip(*(column.to_pylist() for column in batch[at:at + PART].columns)):
                    yield digest, text, (rank["known"], rank["id"], rank["tie"]), row, copies

    def packed(rows: list) -> pa.RecordBatch:
        digests, texts, ranks, kept, copies = zip(*rows)
        named = [dict(zip(("known", "id", "tie"), rank)) for rank in ranks]
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip((digests, texts, named, kept, copies), schema)], schema=schema)

    rows, size = [], 0
    for entry in merge_copies(records()):
        rows.append(entry)
        size += len(entry[1]) + 200
        if size > BATCH_BYTES:
            yield packed(rows)
            rows, size = [], 0
    if rows:
        yield packed(rows)


def _merged(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each distinct text: digest, text, rank.id, row (the other columns of the row that stays), copies."""
    ship_package(documents.sparkSession)
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_col]
    hashed = [F.col(f"`{f.name}`") for f in documents.schema if f.name != text_col and not isinstance(f.dataType, (T.MapType, T.VariantType))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.col(id_col).isNotNull()
    smallest = F.lit("" if isinstance(documents.schema[id_col].dataType, T.StringType) else 0).cast(documents.schema[id_col].dataType)
    records = documents.select(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.cast("binary").alias("text"),  # half the memory of Python's own texts where a rare letter is in them
        F.struct(known.alias("known"), F.coalesce(F.col(id_col), smallest).alias("id"), F.xxhash64(*hashed).alias("tie")).alias("rank"),
        F.struct(F.struct(*others).alias("columns"), F.col(text_col).isNull().alias("empty")).alias("row"),
        F.lit(1).cast("long").alias("copies"),
    )
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in records.schema])
    return records.mapInArrow(_merge_batches, nullable).repartition("digest").mapInArrow(_merge_batches, nullable)


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row for each distinct text: the one with the largest id, all columns kept.

    Rows without an id stay only if no equal text has one; among rows alike in id and text one stays.
    """
    merged = _merged(documents, id_col, text_col)
    text = F.when(~F.col("row.empty"), F.col("text").cast("string")).alias(text_col)
    return merged.select([text if c == text_col else F.col("row.columns")[c].alias(c) for c in documents.columns])


def copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the id of the row that stays for its text, the number of rows of that text and the digest.

    Columns: the id, keep_id, group_size, kept, text_sha256. Rows alike in id and text get the same answer.
    """
    groups = _merged(documents.select(id_col, text_col), id_col, text_col).select(
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.when(F.col("rank.known"), F.col("rank.id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
    )
    rows = documents.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of which: one row for each document, dropped ones too."""
    return copy_groups(read_input(spark, data_dir, "documents"))
