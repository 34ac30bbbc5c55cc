"""Find near-duplicate documents by SimHash and a self-join over binary tries.

**Fingerprint.** A text's words (runs of anything but ASCII white space, A-Z lower-cased) give overlapping
shingles of ``SHINGLE_WORDS`` words. Every shingle is hashed to 64 bits, and a bit of the fingerprint is set
if it is set in more than half of the hashes. A text without words has fingerprint zero.

**Links.** Two fingerprints link if at most ``MAX_BITS`` bits differ. Only different fingerprints are
compared, so exact copies cost nothing. The 64 bits are cut into blocks. If at most four bits differ, all but
four blocks are equal, so every link shows up in the group of at least one choice of equal blocks. The
number of blocks follows the number of fingerprints, which keeps groups small at every size.

**Trie.** In a group, the sorted fingerprints are a binary trie: a node is a range that shares its leading
bits. The join starts with every node against itself and walks pairs of nodes down together. It adds up the
bits in which the two differ and drops a pair as soon as they are too many. Pairs of nodes that links have
already joined are dropped as well, so a dense group of near copies does not cost the square of its size.
A group returns one link for each fingerprint at most: to the smallest one it is connected with there.

**Groups of documents** are the connected components of these links.

Null texts count as texts without words. Repeated rows get the same result each. A null document id is
never a component's smallest unless all its ids are null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.texts import read_table
from haulage.operators.graph import min_label_components
from haulage.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Fingerprints that a group of the join should hold on average, at most.
GROUP_FINGERPRINTS = 1000
#: Fingerprints (with their groups whole) and pairs of nodes that a task holds in its arrays at a time.
JOINED_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1:] - 1 if len(words) >= shingle_words else ends[-1:] - 1
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(starts[:count].tolist(), last.tolist())), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 65536):
        part = hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number; ``hex`` shows its bits."""

    @F.arrow_udf("bigint")
    def hashed(column: pa.Array) -> pa.Array:
        codes = np.array([fingerprint(x.as_py(), shingle_words) for x in column], np.uint64)
        return pa.array(codes.view(np.int64))

    return hashed(text)


def _coded(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, code) of every document. Texts stream through Python and are not held for the rows that come back."""
    def coded(batches):
        for batch in batches:
            codes = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes.view(np.int64))], ["doc_id", "text_hash", "code"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(coded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash bigint, code bigint")


def _roots(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each pair (a, b); labels are the smallest member of each component."""
    while True:
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            return labels
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_links(codes: np.ndarray, bounds: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each code, the place of the smallest code that links connect it with in its group.

    ``codes`` are different 64-bit numbers, sorted within each group; ``bounds`` are the groups' first
    places and the total.
    """
    labels = np.arange(len(codes))
    ones = [np.concatenate([[0], np.cumsum((codes >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)]) for bit in range(64)]
    lo, hi = bounds[:-1], bounds[1:]
    keep = hi - lo > 1
    zero = np.zeros(int(keep.sum()), np.int64)
    work = [(0, lo[keep], hi[keep], lo[keep], hi[keep], zero)]  # bit, node a, node b, differing bits
    while work:
        bit, alo, ahi, blo, bhi, bits = work.pop()
        run = np.cumsum(np.concatenate([[0], labels[1:] != labels[:-1]]))
        joined = (run[alo] == run[ahi - 1]) & (run[blo] == run[bhi - 1]) & (labels[alo] == labels[blo])
        single = (ahi - alo == 1) & (bhi - blo == 1)
        ends = np.flatnonzero(single & ~joined)
        if len(ends):
            near = ends[np.bitwise_count(codes[alo[ends]] ^ codes[blo[ends]]) <= max_bits]
            labels = _roots(labels, alo[near], blo[near])
        go = ~single & ~joined
        alo, ahi, blo, bhi, bits = (x[go] for x in (alo, ahi, blo, bhi, bits))
        if not len(alo) or bit == 64:
            continue
        if len(alo) > PAIRS_AT_ONCE:
            half = len(alo) // 2
            work += [(bit, *(x[part] for x in (alo, ahi, blo, bhi, bits))) for part in (slice(half), slice(half, None))]
            continue
        amid, bmid = (h - (ones[bit][h] - ones[bit][l]) for l, h in ((alo, ahi), (blo, bhi)))
        same = alo == blo
        children = [(alo, amid, blo, bmid, bits), (amid, ahi, bmid, bhi, bits), (alo, amid, bmid, bhi, bits + 1),
                    tuple(x[~same] for x in (amid, ahi, blo, bmid, bits + 1))]
        parts = [np.concatenate(x) for x in zip(*children)]
        live = (parts[1] > parts[0]) & (parts[3] > parts[2]) & (parts[4] <= max_bits)
        live &= (parts[0] != parts[2]) | (parts[1] - parts[0] > 1)
        work.append((bit + 1, *(x[live] for x in parts)))
    return labels


def _blocks(count: int, max_bits: int) -> list[int]:
    """Bit masks of the choices of equal blocks, for ``count`` different fingerprints."""
    for blocks in range(max_bits + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        fixed = 64 * (blocks - max_bits) // blocks
        if count <= GROUP_FINGERPRINTS << fixed or blocks == max_bits + 4:
            return [sum((1 << b) - (1 << a) for a, b in chosen)
                    for chosen in combinations(list(zip(edges, edges[1:])), blocks - max_bits)]
    return [(1 << 64) - 1]


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect exactly the fingerprints (column ``code``, all different) which chains of
    pairs with at most ``max_bits`` differing bits connect."""
    signed = [m - (1 << 64) if m >> 63 else m for m in _blocks(codes.count(), max_bits)]
    keyed = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "equal"))

    def join(batches):
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            code = table["code"].to_numpy().view(np.uint64)
            group = np.stack([table["choice"].to_numpy().astype(np.int64), table["equal"].to_numpy()])
            new = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            bounds = np.concatenate([[0], new, [len(code)]])
            order = np.lexsort([code, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))])
            code = code[order]
            labels = trie_links(code, bounds, max_bits)
            linked = np.flatnonzero(labels != np.arange(len(code)))
            return pa.RecordBatch.from_arrays([pa.array(code[x].view(np.int64)) for x in (linked, labels[linked])], ["src", "dst"])

        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= JOINED_AT_ONCE:  # all but the last group are whole
                table = pa.Table.from_batches(held)
                choice, equal = table["choice"].to_numpy(), table["equal"].to_numpy()
                cut = int(np.flatnonzero((choice != choice[-1]) | (equal != equal[-1]))[-1:].sum() + 1)
                if cut > 1:
                    yield links(table.slice(0, cut))
                    held, rows = table.slice(cut).to_batches(), len(table) - cut
        if rows:
            yield links(pa.Table.from_batches(held))

    return (keyed.repartition("choice", "equal").sortWithinPartitions("choice", "equal")
            .mapInArrow(join, "src bigint, dst bigint"))


def classes(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(code, part, component_id) for each different fingerprint of ``prints`` (doc_id, code).

    ``part`` is the component's smallest fingerprint, ``component_id`` its smallest document id.
    """
    first = prints.groupBy("code").agg(F.min("doc_id").alias("first"))
    parts = min_label_components(near_links(first.select("code"), max_bits)).withColumnRenamed("node", "code")
    marked = first.join(parts, "code", "left").withColumn("part", F.coalesce("component", "code"))
    least = marked.groupBy("part").agg(F.min("first").alias("component_id"))
    return marked.join(least, "part").select("code", "part", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and the smallest document id of its group."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("code")).checkpoint()
    return (prints.join(classes(prints, max_bits), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with its columns as they are: the one with the smallest id.

    Rows that share an id are told apart by their text; of rows that agree in both, one stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text_hash = F.xxhash64("text")
    prints = _coded(docs, shingle_words).checkpoint()
    best = (prints.join(classes(prints.select("doc_id", "code"), max_bits), "code")
            .groupBy("part").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best"))
            .select(F.col("best.doc_id").alias("kept_id"), F.col("best.text_hash").alias("kept_hash")))
    kept = docs.join(best, docs["doc_id"].eqNullSafe(best["kept_id"]) & (text_hash == best["kept_hash"]), "left_semi")
    columns = kept.columns
    place = F.row_number().over(Window.partitionBy(kept["doc_id"], text_hash).orderBy(*[F.col(f"`{c}`") for c in columns]))
    numbered = kept.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), place.alias("place"))
    return numbered.where("place = 1").select("row.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"))
