"""Overlapping pairs of intervals that share a key, without pairing every interval of a key.

A self-join on the key alone would pair every two trips of a vehicle: one
busy vehicle can hold a quarter of all trips, so that is quadratic in the
largest group. The join here runs on (key, time bucket). Of two overlapping
intervals, the earlier one still runs when the later one starts. So each
interval is copied into every fixed-width bucket it touches as the earlier
one, and stands only in the bucket of its start as the later one. Every pair
is a candidate once, and the candidates per bucket stay small however many
intervals a key has. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_MINUTES = 360


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str, start: str = "start",
                      end: str = "end", bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Pairs (key, first_id < second_id) of half-open intervals [start, end) that overlap.

    Returns key, first_id, second_id and overlap_minutes (whole minutes, rounded down).
    Intervals must have end > start.
    """
    width = bucket_minutes * 60
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    first_bucket = F.floor(F.timestamp_diff("SECOND", epoch, F.col(start)) / width).cast("bigint")
    last_bucket = F.floor((F.timestamp_diff("SECOND", epoch, F.col(end)) - 1) / width).cast("bigint")
    earlier = intervals.select(key, F.explode(F.sequence(first_bucket, last_bucket)).alias("_bucket"),
                               F.col(id_col).alias("a_id"), F.col(start).alias("a_start"), F.col(end).alias("a_end"))
    later = intervals.select(key, first_bucket.alias("_bucket"), F.col(id_col).alias("b_id"),
                             F.col(start).alias("b_start"), F.col(end).alias("b_end"))
    starts_first = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_id") < F.col("b_id")))
    pairs = earlier.join(later, [key, "_bucket"]).where(starts_first & (F.col("b_start") < F.col("a_end")))
    seconds = F.timestamp_diff("SECOND", F.col("b_start"), F.least("a_end", "b_end"))
    return pairs.select(key, F.least("a_id", "b_id").alias("first_id"), F.greatest("a_id", "b_id").alias("second_id"),
                        F.floor(seconds / 60).cast("bigint").alias("overlap_minutes"))
