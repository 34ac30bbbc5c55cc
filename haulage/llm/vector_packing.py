"""Pack documents into training sequences by vector best fit.

Each piece of a document asks for three things: tokens, one of the documents that a sequence may hold, and
attention cost (the square of its length, since attention stays within a document). A sequence has a
capacity of each. Pieces are placed from the largest to the smallest, each in the open sequence that has
room in every respect and fits best: either the one left with the smallest weighted norm of what remains,
or the one whose remaining room points most in the piece's direction (weighted dot product).

Documents are spread by a hash over groups of about ``GROUP_BYTES`` of text, and every group is packed by
itself, so the work spreads over the cluster however large the corpus is. Only lengths and checksums are
shuffled, never the tokens. With the default capacities only the tokens bind.

Null texts are empty documents of one separator. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.byte_bpe import vocabulary_path
from haulage.llm.pieces import GROUP_BYTES, SEQUENCE_TOKENS, cuts, document_ids
from haulage.llm.texts import groups_for, read_table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def document_pieces(docs: DataFrame, path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of each document, with the CRC-32 of its ids as little-endian 32-bit numbers."""
    path = vocabulary_path(path)

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = document_ids(text.as_py(), path)
                for i, (start, length) in enumerate(cuts(len(ids), size)):
                    rows.append((doc_id, i, start, length, zlib.crc32(ids[start:start + length].astype("<u4").tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def vector_best_fit(lengths: np.ndarray, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
                    attention: int | None = None, weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
                    measure: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given the pieces' lengths.

    The capacities default to values that the token capacity implies. A piece that no empty sequence could
    take is an error. Ties go to the sequence opened first, and equal lengths are placed in the given order.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens * tokens], np.int64)
    lengths = np.asarray(lengths, np.int64)
    demands = np.stack([lengths, np.ones_like(lengths), lengths * lengths], axis=1)
    if (demands > capacity).any():
        raise ValueError("a piece is larger than an empty sequence")
    scale = np.array(weights) / capacity.astype(float) ** 2
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((64, 3), np.int64)  # of the open sequences
    numbers = np.zeros(64, np.int64)
    held = made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, left = demands[i], room[:held]
        fits = np.flatnonzero((left >= need).all(axis=1))
        if len(fits):
            if measure == "norm":
                best = fits[np.argmin(((left[fits] - need) ** 2 * scale).sum(axis=1))]
            else:
                best = fits[np.argmax((left[fits] * need * scale).sum(axis=1))]
        else:
            if held == len(room):
                room, numbers = np.concatenate([room, np.zeros_like(room)]), np.concatenate([numbers, np.zeros_like(numbers)])
            best, held, made = held, held + 1, made + 1
            room[best], numbers[best] = capacity, made - 1
        sequence[i], offset[i] = numbers[best], tokens - room[best, 0]
        room[best] -= need
        if not room[best].all():  # full: the open sequences stay in the order in which they were opened
            room[best:held - 1], numbers[best:held - 1] = room[best + 1:held].copy(), numbers[best + 1:held].copy()
            held -= 1
    return sequence, offset


def pack(docs: DataFrame, path: str | None = None, size: int = SEQUENCE_TOKENS, documents: int | None = None,
         attention: int | None = None, measure: str = "norm", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Place every piece of every document: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    groups = groups_for(docs, "text", group_bytes)
    pieces = document_pieces(docs, path, size)

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = vector_best_fit(table["length"].to_numpy(), size, documents, attention, measure=measure)
        first = table["pack_group"][0].as_py() << 32
        return (table.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence + first))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("pack_group").applyInArrow(place, PIECES + ", sequence_id bigint, offset bigint"))


def run_pack(spark: SparkSession, folder: str) -> DataFrame:
    return pack(read_table(spark, folder, "documents"))
