"""Quality rules on how well a text compresses.

Prose compresses within a narrow band that depends on its length. Text far below the band repeats itself
(lists, boilerplate, one phrase over and over); text above it is noise (encoded data, random characters).
A text is kept if

- it has at least ``MIN_WORDS`` words, and at most half of them stand in three-word windows that occur twice;
- its zstandard ratio (compressed size by size) lies within the band for its length (``BANDS``);
- and so does the ratio of at least three quarters of its chunks (``CHUNKS``), so that one clean half cannot hide
  a junk half. Chunks have a fixed size and lie evenly from the text's start to its end, overlapping where it is no
  multiple of that size. Only a text shorter than the smallest chunk has none.

Words are runs of anything but ASCII white space. A null text has no words and is rejected.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
LEVEL = 3

#: From this many bytes on: the lowest and highest ratio that prose has, up to about one text in two hundred.
BANDS = [(0, 0.0, 9.0), (200, 0.57, 0.90), (400, 0.52, 0.80), (800, 0.475, 0.72), (1600, 0.455, 0.66), (3200, 0.43, 0.62),
         (6400, 0.41, 0.60), (12800, 0.395, 0.60), (51200, 0.36, 0.60)]

#: From this many bytes of text on: the size of a chunk, and the lowest and highest ratio of one.
CHUNKS = [(256, 256, 0.50, 0.88), (4096, 2048, 0.40, 0.70)]

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window found twice or more, each counted once."""
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    if len(found) == len(windows):
        return 0
    covered = upto = 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def chunks(data: bytes, size: int) -> list[bytes]:
    """As few chunks of this size as hold the whole text, evenly spaced."""
    count = -(-len(data) // size)
    starts = [i * (len(data) - size) // max(count - 1, 1) for i in range(count)]
    return [data[i:i + size] for i in starts]


def in_band(data: bytes) -> bool:
    """Whether the whole text and most of its chunks compress like prose."""
    compress = _compressor().compress
    low, high = next((a, b) for n, a, b in reversed(BANDS) if len(data) >= n)
    if not low * len(data) <= len(compress(data)) <= high * len(data):
        return False
    for least, size, low, high in reversed(CHUNKS):
        if len(data) >= least:
            parts = chunks(data, size)
            odd = sum(not low * size <= len(compress(x)) <= high * size for x in parts)
            return 4 * odd <= len(parts)
    return True


def judge(text: str | None) -> tuple[int, int, int, int, int, bool, bool]:
    """The measures, whether the base rules fail, and whether the text is kept."""
    text = text or ""
    data = text.encode()
    words = data.split()
    seen: Counter[bytes] = Counter(line for line in data.split(b"\n") if line.strip())
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            sum(seen.values()) - len(seen), repeated, failed, not failed and in_band(data))


def quality(text: Column) -> Column:
    """Struct of the measures, ``base_failed`` and ``kept``."""
    names = [*MEASURES, "base_failed", "kept"]
    kinds = [pa.int64()] * len(MEASURES) + [pa.bool_()] * 2

    @F.arrow_udf(", ".join(f"{n} {'boolean' if k == pa.bool_() else 'bigint'}" for n, k in zip(names, kinds)))
    def judged(column: pa.Array) -> pa.Array:
        rows = [judge(x.as_py()) for x in column]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return judged(text)


def measure(docs: DataFrame) -> DataFrame:
    """The measures and the verdict for every document."""
    return docs.select("doc_id", quality(F.col("text")).alias("found")).select("doc_id", "found.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their columns as they are."""
    return docs.where(quality(docs["text"])["kept"])


def run_measure(spark: SparkSession, folder: str) -> DataFrame:
    return measure(read_table(spark, folder, "documents"))
