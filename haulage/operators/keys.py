"""Surrogate keys: integers numbered from 1 in a fixed order, computed without a single-task window.

``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id()`` changes with the input's partitioning. The
key here is the exact rank of each row in the given order, computed as:

1. range-partition the rows on the order columns (Spark samples the
   boundaries, so every bucket holds a similar share of rows) and sort each
   bucket where it is;
2. number the rows inside each bucket;
3. checkpoint the numbered rows to the shared checkpoint folder, so that
   the bucket sizes and the numbering below read one stored copy (range
   boundaries come from a sample, and a recomputed branch could sample a
   differently ordered input);
4. add the number of rows in all earlier buckets, from a table with one
   row per bucket (its size is bounded by the bucket count, so it is
   broadcast).

That takes one shuffle of the rows. Without a given number of buckets,
adaptive execution merges small ones.

Because the result is the rank itself, it is the same however the input is
split or however often a lost task is recomputed, so a key computed twice
in one plan agrees with itself. The order columns must identify a row.

A row may take several keys in a row (``takes``). Its key is then the first of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulage.session import ensure_checkpoint_dir


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _first_places(takes: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set ``_pos`` to the first of the places that each row of a sorted bucket takes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            taken = batch.column(takes).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = before + np.cumsum(taken)
            yield batch.set_column(batch.schema.get_field_index("_pos"), "_pos", pa.array(ends - taken + 1, pa.int64()))
            before = int(ends[-1]) if len(ends) else before

    return run


def with_dense_key(df: DataFrame, order: Sequence[str | Column], key: str,
                   buckets: int | None = None, takes: str | None = None) -> DataFrame:
    """Add ``key``: 1, 2, ... in ``order``, which must be unique per row.

    ``takes`` names a column that says how many keys each row takes.
    """
    ordering = _order_columns(order)
    count = [] if buckets is None else [max(1, buckets)]
    # The id holds the partition number above its lowest 33 bits and the row's place in the partition in them.
    row = F.col("_row")
    numbered = (df.repartitionByRange(*count, *ordering).sortWithinPartitions(*ordering)
                .withColumn("_row", F.monotonically_increasing_id())
                .withColumn("_bucket", F.shiftright(row, 33)).withColumn("_pos", row - F.shiftleft(F.col("_bucket"), 33) + 1)
                .drop("_row"))
    if takes:
        numbered = numbered.mapInArrow(_first_places(takes), numbered.schema)
    ensure_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    last = F.col("_pos") + F.col(takes) - 1 if takes else F.col("_pos")
    sizes = numbered.groupBy("_bucket").agg(F.max(last).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    keyed = numbered.join(F.broadcast(offsets), "_bucket")
    return keyed.withColumn(
        key, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")).cast("bigint")
    ).drop("_bucket", "_pos", "_before")


def dense_key_table(df: DataFrame, column: str, key: str, buckets: int | None = None) -> DataFrame:
    """One row per distinct non-null ``column`` value with its rank from 1 in binary order."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return with_dense_key(values, [column], key, buckets).select(column, key)
