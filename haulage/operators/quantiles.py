"""Exact per-group medians without sorting a whole group in one task.

An exact ``percentile`` or a window ordered within the group puts every
value of a group into one task; a route can carry a large share of all
shipments. Here:

1. one aggregation per group gives its count and two approximate quantiles
   just below and above the middle (Spark's sketch bounds the rank error by
   count / accuracy), which bracket the middle ranks;
2. only values inside that bracket are kept, and counted per distinct value
   (so ties collapse), together with the exact count of values below it;
3. the middle ranks are found by a running count over that short histogram.

A group whose bracket does not contain its middle ranks (the sketch is off
by more than its bound) falls back to the full histogram of its values, so
the answer is exact in every case. Medians of an even count average the two
middle values.

The brackets and the medians, one row per group, are stored in between.
Every pass is then a job of its own, and no task holds the sorts of all
passes in memory at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.session import ensure_checkpoint_dir

ACCURACY = 10000
MARGIN = 4.0 / ACCURACY


def _middle_ranks(n):
    return F.floor((n + 1) / 2).cast("bigint"), (F.floor(n / 2) + 1).cast("bigint")


def group_medians(df: DataFrame, group: str, value: str, accuracy: int = ACCURACY) -> DataFrame:
    """One row per ``group`` value: n (non-null values) and the exact median of ``value``."""
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.select(group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    margin = 4.0 / accuracy
    stats = vals.groupBy(group).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"))
    bounds = stats.select(group, "n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    marked = vals.join(bounds, group)
    below = marked.groupBy(group).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"))
    lo_rank, hi_rank = _middle_ranks(F.col("n"))
    checked = (bounds.join(below, group)
               .withColumn("_exact", (F.col("_below") < lo_rank) & (F.col("_upto") >= hi_rank))).checkpoint()
    # Groups the sketch brackets keep values in [lo, hi]; any other group keeps all of its values.
    window = checked.select(group, "n", "_lo", "_hi", "_exact",
                            F.when(F.col("_exact"), F.col("_below")).otherwise(F.lit(0)).alias("_offset"))
    kept = (vals.join(window, group)
            .where(~F.col("_exact") | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))))
    hist = kept.groupBy(group, "n", "_offset", "_v").agg(F.count("*").alias("_c"))
    run = Window.partitionBy(group).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumn("_cum", F.col("_offset") + F.sum("_c").over(run))
    lo_rank, hi_rank = _middle_ranks(F.col("n"))
    picked = ranked.groupBy(group, "n").agg(
        F.min(F.when(F.col("_cum") >= lo_rank, F.col("_v"))).alias("_m1"),
        F.min(F.when(F.col("_cum") >= hi_rank, F.col("_v"))).alias("_m2"))
    return picked.select(group, "n", ((F.col("_m1") + F.col("_m2")) / 2).alias("median")).checkpoint()
