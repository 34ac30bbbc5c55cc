"""The route network: reachability, least estimated hours, connected parts and routes without an alternative.

Routes are directed edges from origin to destination place; places need not
exist in the places table. Searches start from the place of every
distribution centre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.operators.bridges import critical_edges
from haulage.operators.current import current_records, distinct_links
from haulage.operators.graph import earliest_times, fewest_hops, least_cost, min_label_components
from haulage.sources.tables import read_tables


DEFAULT_START = "2025-06-01 00:00:00"


def _sources(centers: DataFrame) -> DataFrame:
    return centers.where(F.col("place_id").isNotNull()).select(
        F.col("center_id").alias("source"), F.col("place_id").alias("node"))


def route_reachability(routes: DataFrame, centers: DataFrame) -> DataFrame:
    """Places reachable from each centre along routes, with the fewest hops."""
    edges = routes.select(F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"))
    return fewest_hops(_sources(centers), edges).select(
        F.col("source").alias("center_id"), F.col("node").alias("place_id"), "hops")


def route_shortest_hours(routes: DataFrame, centers: DataFrame) -> DataFrame:
    """Least total estimated hours from each centre to every place it can reach.

    Routes with a missing or negative estimate are not edges.
    """
    edges = (routes.where(F.col("est_hours").isNotNull() & (F.col("est_hours") >= 0))
             .select(F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"),
                     F.col("est_hours").cast("bigint").alias("weight")))
    return least_cost(_sources(centers), edges).select(
        F.col("source").alias("center_id"), F.col("node").alias("place_id"),
        F.col("cost").cast("bigint").alias("min_hours"))


def route_components(routes: DataFrame) -> DataFrame:
    """Each place on any route with its component (smallest connected place id) and the component's size."""
    edges = routes.select(F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"))
    comp = min_label_components(edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("place_id"), "component",
                                                F.col("size").cast("bigint"))


def critical_routes(routes: DataFrame) -> DataFrame:
    """Routes whose closure would cut places off, with the number of places in the smaller part. Routes can be used both ways."""
    edges = routes.select(F.col("route_id").alias("edge"), F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"))
    return critical_edges(edges).select(F.col("edge").alias("route_id"), F.col("nodes_cut_off").alias("places_cut_off"))


def earliest_arrival(shipments: DataFrame, links: DataFrame, routes: DataFrame, centers: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """When freight that waits at each centre from ``start`` on could have reached every place, by changing between trips that really ran.

    ``direct_arrival`` is the earliest by a single trip, null if there is none.
    """
    ran = current_records(shipments).where("arrived_at > departed_at").where(F.col("departed_at") >= F.lit(start).cast("timestamp_ntz"))
    rides = (ran.select("shipment_id", "departed_at", "arrived_at").join(distinct_links(links), "shipment_id").join(routes, "route_id")
             .select(F.col("origin_id").alias("src"), F.col("destination_id").alias("dst"), F.col("departed_at").alias("leaves"), F.col("arrived_at").alias("reaches")))
    found = earliest_times(_sources(centers).withColumn("since", F.lit(start).cast("timestamp_ntz")), rides)
    return found.select(F.col("source").alias("center_id"), F.col("node").alias("place_id"), "arrival", F.col("direct").alias("direct_arrival"))


def run_route_reachability(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["routes", "centers"])
    return route_reachability(t["routes"], t["centers"])


def run_route_shortest_hours(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["routes", "centers"])
    return route_shortest_hours(t["routes"], t["centers"])


def run_route_components(spark: SparkSession, root: str) -> DataFrame:
    return route_components(read_tables(spark, root, ["routes"])["routes"])


def run_critical_routes(spark: SparkSession, root: str) -> DataFrame:
    return critical_routes(read_tables(spark, root, ["routes"])["routes"])


def run_earliest_arrival(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["shipments", "shipment_routes", "routes", "centers"])
    return earliest_arrival(t["shipments"], t["shipment_routes"], t["routes"], t["centers"])
