"""Clients that were probably entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.text import canonical
from haulage.operators.similar import similar_pairs
from haulage.sources.tables import read_tables

MOST_EDITS = 2


def client_matches(accounts: DataFrame, places: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Pairs of accounts in one region whose names are at most ``edits`` edits apart, apart from case, blanks and Unicode form.

    Names are compared once each, however many accounts share them. Accounts without a name or a region are left out.
    """
    named = (accounts.select("client_id", "place_id", canonical("client_name").alias("name"))
             .join(places.select("place_id", canonical("region").alias("region")), "place_id")
             .where("name <> '' AND region <> ''").select("client_id", "region", "name"))
    pairs = similar_pairs(named.select("region", "name").distinct(), "region", "name", edits)
    a, b = (named.select("region", F.col("name").alias(x), F.col("client_id").alias(f"{x}_id")) for x in "ab")
    same = a.join(b.withColumnRenamed("b", "a"), ["region", "a"]).where("a_id < b_id").withColumn("edits", F.lit(0))
    found = pairs.join(a, ["region", "a"]).join(b, ["region", "b"]).select("a_id", "b_id", "edits").unionByName(same.select("a_id", "b_id", "edits"))
    return found.select(F.least("a_id", "b_id").alias("first_id"), F.greatest("a_id", "b_id").alias("second_id"), F.col("edits").cast("int"))


def run_client_matches(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["accounts", "places"])
    return client_matches(t["accounts"], t["places"])
