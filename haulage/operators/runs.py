"""Rows that differ only in keys that count up, held as one row with their number.

A shipment has a fact row for each dimension row of its route. At a place shared by many clients these are many, and
their number grows with shipments times clients. They are alike but for two keys that count up together, so one row
with the first keys and ``run_length`` says the same. Joins, sums and storage take such runs; ``single_rows`` gives the
rows themselves, without a shuffle. A table without ``run_length`` has runs of one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH = "run_length"
COUNTING = ("shipment_key", "route_key")
#: Keys whose runs are compared in one window.
BLOCK = 1 << 16


def run_length(rows: DataFrame) -> Column:
    """How many rows each row of the table stands for."""
    return F.col(LENGTH) if LENGTH in rows.columns else F.lit(1).cast("bigint")


def as_runs(rows: DataFrame) -> DataFrame:
    """The table with its ``run_length``, as its last column."""
    return rows.select(*[c for c in rows.columns if c != LENGTH], run_length(rows).alias(LENGTH))


def single_rows(rows: DataFrame) -> DataFrame:
    """Every row that the runs stand for, with its own keys."""
    if LENGTH not in rows.columns:
        return rows
    columns = [c for c in rows.columns if c != LENGTH]
    place = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(LENGTH) - 1)).alias("_place")
    return rows.select(*columns, place).select(*[(F.col(c) + F.col("_place")).alias(c) if c in COUNTING else F.col(c) for c in columns])


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """(violations): how many single rows have no ``key`` or one that another row has too.

    Runs are cut at fixed keys, so that each window holds a bounded stretch. Only runs that overlap are taken apart.
    """
    first, last = F.col("first"), F.col("last")
    runs = as_runs(rows).select(F.col(key).alias("first"), (F.col(key) + F.col(LENGTH) - 1).alias("last"), LENGTH)
    block = F.floor(first / BLOCK), F.floor(last / BLOCK)
    pieces = runs.where("first IS NOT NULL").select("first", "last", F.explode(F.sequence(*block)).alias("block")).select(
        "block", F.greatest(first, F.col("block") * BLOCK).alias("first"), F.least(last, F.col("block") * BLOCK + BLOCK - 1).alias("last"))
    order = Window.partitionBy("block").orderBy("first", "last")
    touching = (pieces.withColumn("before", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("after", F.lead("first").over(order)).where("before >= first OR after <= last"))
    repeated = touching.select(F.explode(F.sequence("first", "last")).alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return (repeated.select("n").unionByName(runs.where("first IS NULL").select(F.col(LENGTH).alias("n")))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
