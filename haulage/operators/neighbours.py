"""Each row beside the row before it in its group, without sorting a whole group in one task.

A window over the key alone would put a busy vehicle's trips, a quarter of all, into one task. The window here
runs over (key, bucket). Only the first row of a bucket looks further back: to the last row of the key's nearest
earlier bucket, from a table with one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, order: Sequence[str], bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the previous row of the same ``key`` as a struct, null for the key's first row.

    ``order`` must be unique within a key and have no nulls; ``bucket`` must never fall along it. Rows without a
    key are dropped.
    """
    record = F.struct(*order, *[c for c in rows.columns if c not in order])
    rows = rows.withColumn("_bucket", bucket)
    lasts = rows.groupBy(key, "_bucket").agg(F.max(record).alias("_last"))
    earlier = lasts.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_earlier"))
    within = F.lag(record).over(Window.partitionBy(key, "_bucket").orderBy(*order))
    return (rows.withColumn("_within", within).join(earlier, [key, "_bucket"])
            .withColumn(name, F.coalesce("_within", "_earlier")).drop("_bucket", "_within", "_earlier"))
