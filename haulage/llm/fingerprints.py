"""Document fingerprints that can be added, subtracted and compared.

A text is a multiset of paragraphs; long ones count as stretches of about ``STRETCH_WORDS`` words. A hash of the words says
where a stretch ends, so an edit leaves the rest of its paragraph alone, also if it adds or removes words. Each stretch is
hashed to a wide vector of ``LANES`` numbers, +1 or -1, and the fingerprint is the sum of these vectors modulo 2^32. Therefore:

- equal texts, and texts whose paragraphs only stand in another order, have equal fingerprints;
- adding or removing a paragraph adds or subtracts its vector (``combine``); the text isn't needed again;
- the angle between two fingerprints estimates how much the texts share (``likeness``).

A null text is empty, and its fingerprint is all zeros. White space and letter case count only as far as they
separate words: stretches are compared by their exact words.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from hashlib import sha256
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import groups_for, read_table

LANES = 256
STRETCH_WORDS = 3
LONGEST_STRETCH = 8

#: Text that one sorted run of documents holds, in bytes. Tasks read runs as a stream, so longer ones need no more memory.
RUN_BYTES = 16_000_000
#: There are never more runs than this, so what the driver knows of them, two numbers each, stays under a few megabytes.
MOST_RUNS = 65_536


def stretches_of(text: str) -> list[bytes]:
    """Cut every line after each word whose hash is divisible by ``STRETCH_WORDS``, and after ``LONGEST_STRETCH`` words at the latest."""
    found = []
    for line in text.encode().split(b"\n"):
        words = line.split()
        first = 0
        for place, word in enumerate(words, 1):
            if crc32(word) % STRETCH_WORDS == 0 or place - first == LONGEST_STRETCH:
                found.append(b" ".join(words[first:place]))
                first = place
        if first < len(words):
            found.append(b" ".join(words[first:]))
    return found


def vector(text: str | None) -> np.ndarray:
    """The fingerprint of a text, as ``LANES`` numbers modulo 2^32."""
    stretches = stretches_of(text or "")
    total = np.full(LANES, -len(stretches), np.int64)
    for first in range(0, len(stretches), 10_000):
        bits = b"".join(xxhash.xxh3_128_digest(x, seed) for x in stretches[first:first + 10_000] for seed in range(LANES // 128))
        total += 2 * np.unpackbits(np.frombuffer(bits, np.uint8).reshape(-1, LANES // 8), axis=1).sum(axis=0, dtype=np.int64)
    return total.astype(np.uint32)


def text_form(fingerprint: np.ndarray) -> str:
    return fingerprint.astype("<u4").tobytes().hex()


def combine(fingerprint: str, other: str, sign: int = 1) -> str:
    """The fingerprint after the text behind ``other`` is added (sign 1) or removed (sign -1)."""
    a, b = (np.frombuffer(bytes.fromhex(x), "<u4") for x in (fingerprint, other))
    return text_form((a.astype(np.int64) + sign * b.astype(np.int64)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 for texts that share nothing, 1 for equal ones: the cosine of the angle, not below 0."""
    x, y = (v.astype(np.int32).astype(float) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    if not size:
        return float(not x.any() and not y.any())
    return 1.0 if np.array_equal(a, b) else float(min(1.0, max(0.0, x @ y / size)))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the first as many characters of ``following``."""
    count = len(text) // 4
    return text[:len(text) - count] + following[:count]


def with_next(docs: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Deal (doc_id, text) out in sorted runs: (run, extra, doc_id, text).

    Runs are ranges of ids. Each ends with an ``extra`` row: the document that follows its last one, which for
    the last run is the first of all. The driver sees the runs' bounds and first ids only.
    """
    runs = min(MOST_RUNS, groups_for(docs, "text", run_bytes))
    bounds = docs.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs) if runs > 1 else []

    def run_of(doc_id: int | None) -> int:
        return 0 if doc_id is None else bisect_right(bounds, doc_id)

    @F.arrow_udf("int")
    def own_run(ids: pa.Array) -> pa.Array:
        return pa.array([run_of(x) for x in ids.to_pylist()], pa.int32())

    first = {r["run"]: r["first"]["doc_id"] for r in docs.select("doc_id", own_run("doc_id").alias("run")).groupBy("run").agg(
        F.min(F.struct(F.col("doc_id").isNotNull().alias("set"), "doc_id")).alias("first")).collect()}
    used = sorted(first)
    before = {first[b]: a for a, b in pairwise(used)} | ({first[used[0]]: used[-1]} if used else {})

    @F.arrow_udf("array<struct<run: int, extra: boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        rows = [[{"run": run_of(x), "extra": False}] + ([{"run": before[x], "extra": True}] if x in before else []) for x in ids.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("run", pa.int32()), ("extra", pa.bool_())])))

    dealt = docs.select(F.explode(places("doc_id")).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (dealt.select("place.*", "doc_id", "text").repartition(2 * runs, "run")
            .sortWithinPartitions("run", "extra", F.col("doc_id").asc_nulls_first(), "text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited form, whose last quarter comes from the document after it.

    Documents follow each other by ascending id (null first, equal ids by text), and the first follows the last.
    """
    def compare(batches):
        last = None  # run, id, text and fingerprint of the row before
        for batch in batches:
            rows = []
            for run, extra, doc_id, text in zip(*[batch.column(i).to_pylist() for i in range(3)], batch.column(3)):
                if extra and (last is None or last[0] != run):
                    continue
                text = text.as_py()
                own = vector(text)
                if last and last[0] == run:
                    changed = edited(last[2], text)
                    after = vector(changed)
                    rows.append((last[1], len(last[2]), sha256(changed.encode()).hexdigest(), text_form(last[3]), text_form(after),
                                 likeness(last[3], after), likeness(last[3], own)))
                last = None if extra else (run, doc_id, text, own)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs.select(F.col("doc_id").cast("bigint"), "text")).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def run_fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprint_edits(read_table(spark, folder, "documents"))
