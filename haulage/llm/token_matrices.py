"""Write documents as packed matrices of token ids, ready for training.

Pieces are packed by best-fit decreasing: from the longest to the shortest, each goes into the sequence with
the least room that still takes it. A segment tree over the amounts of room (0 to the length of a sequence)
finds that sequence in a few steps, however many are open.

Each result row is one row of the matrix: its ids as little-endian 16-bit numbers (32-bit for vocabularies
that need them), filled up with the separator; the cumulative lengths of its segments, beginning with 0; and
each token's position, which starts again at 0 with every segment. The document and piece behind every
segment are kept, so that documents can be put together again without loss.

Documents are spread over groups of bounded size by a hash, and one shuffle brings the ids of a group together.
A null text is an empty document of one separator.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.byte_bpe import codec, vocabulary_path
from haulage.llm.pieces import GROUP_BYTES, SEPARATOR, SEQUENCE_TOKENS, cuts, document_ids
from haulage.llm.texts import groups_for, read_table

MATRIX_ROWS = ("sequence_id bigint, ids binary, n_tokens int, segment_ends array<int>, positions binary, "
               "doc_ids array<bigint>, pieces array<int>")


class RoomTree:
    """Sequences by the room they have left; finds the least room that is enough."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``, if there is any."""
        node = need + self.leaves
        while not self.count[node]:  # climb until something lies at or to the right of ``need``
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """The pieces (by their place in ``lengths``) of each sequence, in the order in which they were put there."""
    tree, sequences = RoomTree(size), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = size, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], sequence)
    return sequences


def matrices(docs: DataFrame, path: str | None = None, size: int = SEQUENCE_TOKENS,
             group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row for each packed sequence; columns as in ``MATRIX_ROWS``."""
    path = vocabulary_path(path)
    width = "<u2" if len(codec(path).ranks) <= 1 << 16 else "<u4"
    groups = groups_for(docs, "text", group_bytes)

    def cut(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(first, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = document_ids(text.as_py(), path).astype(width)
                    rows += [(doc_id, i, ids[a:a + n].tobytes()) for i, (a, n) in enumerate(cuts(len(ids), size))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.int32(), pa.binary()])],
                    ["doc_id", "piece", "ids"])

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids", "ascending")])
        doc_ids, pieces = table["doc_id"].to_pylist(), table["piece"].to_pylist()
        ids = [np.frombuffer(x.as_py(), width) for x in table["ids"]]
        rows, first = [], table["pack_group"][0].as_py() << 32
        for number, members in enumerate(best_fit_decreasing([len(x) for x in ids], size)):
            lengths = [len(ids[i]) for i in members]
            line, places = np.full(size, SEPARATOR, width), np.zeros(size, width)
            line[:sum(lengths)] = np.concatenate([ids[i] for i in members])
            places[:sum(lengths)] = np.concatenate([np.arange(n) for n in lengths])
            rows.append({"sequence_id": first + number, "ids": line.tobytes(), "n_tokens": sum(lengths),
                         "segment_ends": [0, *np.cumsum(lengths).tolist()], "positions": places.tobytes(),
                         "doc_ids": [doc_ids[i] for i in members], "pieces": [pieces[i] for i in members]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("sequence_id", pa.int64()), ("ids", pa.binary()), ("n_tokens", pa.int32()), ("segment_ends", pa.list_(pa.int32())),
            ("positions", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32()))]))

    return (docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, "doc_id bigint, piece int, ids binary")
            .withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(groups)))
            .groupBy("pack_group").applyInArrow(fill, MATRIX_ROWS))


def run_matrices(spark: SparkSession, folder: str) -> DataFrame:
    return matrices(read_table(spark, folder, "documents"))
