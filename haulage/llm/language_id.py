"""Tell a text's language by compressing it.

A zstandard compressor that has seen a sample of a language (a raw-content dictionary) writes text of that
language in fewer bytes. Each text is compressed whole once for each language, and the smallest result wins;
ties go to the language with more labelled rows. A margin under ``MIN_MARGIN`` bytes to the second best is too
narrow, and such a text is rejected (``kept`` is false), as is one that is null or has no letter (``und``).

The dictionaries are fitted on a bounded sample: up to ``SAMPLE_ROWS`` labelled rows of each language, picked by a hash. The
rows of a language share ``DICTIONARY_BYTES`` characters, so a rare one has longer stretches of fewer texts. A stretch begins
anywhere in its text, also by a hash. One row in four, by its id, is held out of the sample for measuring.

Without any labelled row no language can be told. Every text is then ``und``, and ``keep_known`` keeps all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import read_table

UNDETERMINED = "und"
SAMPLE_ROWS = 200
DICTIONARY_BYTES = 110_000
LEVEL = 9
MIN_MARGIN = 2
HELD_OUT = (4, 2)


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept out of the sample; a null id counts as an empty one."""
    parts, part = HELD_OUT
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == part


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, dictionary_bytes: int = DICTIONARY_BYTES) -> list[tuple[str, bytes]]:
    """(language, dictionary) of each label, the most frequent first. The sample is at most a few megabytes."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    parts = 1 << 40

    def of_language(value: Callable[[int], int]) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, value(n))]), F.col("lang"))

    share = of_language(lambda n: min(parts, 2 * sample_rows * parts // n))
    length = of_language(lambda n: dictionary_bytes // min(n, sample_rows))
    starts = F.greatest(F.length("text") - length + 1, F.lit(1))
    stretch = F.substring(F.col("text"), (F.pmod(F.xxhash64(F.lit("start"), "text"), starts) + 1).cast("int"), length.cast("int"))
    order = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts))
    texts = defaultdict(dict)
    for row in sorted(known.where(order < share).select(
            "lang", order.alias("place"), stretch.alias("text")).collect()):
        if len(texts[row["lang"]]) < sample_rows:
            texts[row["lang"]][row["text"]] = None
    return [(lang, "\n".join(texts[lang]).encode()) for lang in sorted(texts, key=lambda x: (-counts[x], x))]


@lru_cache(maxsize=2)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, sample in samples:
        known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                    write_checksum=False, write_dict_id=False)))
    return made


def classify(text: str | None, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """The language, a score from 0.5 (a tie) to 1, and whether the margin is wide enough."""
    if not compressors or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    data = text.encode()
    sizes = [len(c.compress(data)) for _, c in compressors]
    least = min(sizes)
    margin = min([x for i, x in enumerate(sizes) if i != sizes.index(least)], default=least + 64) - least
    return compressors[sizes.index(least)][0], 1 - 0.5 ** (1 + margin / 2), margin >= MIN_MARGIN


def language(text: Column, samples: list[tuple[str, bytes]]) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``kept``."""
    samples = tuple(samples)

    @F.arrow_udf("lang_pred string, score double, kept boolean")
    def classified(column: pa.Array) -> pa.Array:
        compressors = _compressors(samples)
        rows = [classify(x.as_py(), compressors) for x in column]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], k) for i, k in enumerate([pa.string(), pa.float64(), pa.bool_()])],
            ["lang_pred", "score", "kept"])

    return classified(text)


def predict(docs: DataFrame) -> DataFrame:
    """The language of every document, from its text alone."""
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), learn(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_known(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with their columns as they are; all of them if no language is known."""
    samples = learn(docs)
    return docs.where(language(docs["text"], samples)["kept"]) if samples else docs


def run_predict(spark: SparkSession, folder: str) -> DataFrame:
    return predict(read_table(spark, folder, "documents"))
