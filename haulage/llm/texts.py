"""Small helpers that the text operators share."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of text that a Python worker holds in working arrays at a time.
SLICE_CHARS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of part files) under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def strings(column: pa.Array) -> list[str]:
    """The column's values, with nulls as empty texts."""
    return [x or "" for x in column.to_pylist()]


def slices(texts: list[str], chars: int = SLICE_CHARS):
    """Cut ``texts`` into runs of about ``chars`` characters; a longer text is a run of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield texts[first:i]
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield texts[first:]


def groups_for(docs: DataFrame, text: str, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` of text the table makes; at least one."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)).cast("bigint"))).first()[0] or 0
    return max(1, math.ceil(total / group_bytes))
