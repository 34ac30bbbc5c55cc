"""Sketch-based figures: trip-hour quantiles, distinct clients and heavy routes.

Each is one aggregation with a mergeable sketch or counter, so partial
results are combined map-side and only small summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.columns import month_start, trip_seconds
from haulage.operators.current import CURRENT_SHIPMENTS_CTE_SQL, current_records, distinct_links
from haulage.sources.tables import read_tables

QUANTILE_ACCURACY = 10000  # rank error at most count / accuracy
DISTINCT_RSD = 0.01        # relative standard deviation of the distinct-count sketch


def duration_quantiles(shipments: DataFrame, shipment_routes: DataFrame) -> DataFrame:
    """Approximate median and 90th-percentile trip hours per linked route, with exact trip counts."""
    trips = (current_records(shipments).select("shipment_id", (trip_seconds() / 3600.0).alias("hours"))
             .where(F.col("hours").isNotNull()))
    return (trips.join(distinct_links(shipment_routes), "shipment_id").groupBy("route_id")
            .agg(F.count("*").alias("trips"),
                 F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
            .select("route_id", "trips", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")))


def distinct_clients(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame,
                     places: DataFrame) -> DataFrame:
    """Approximate distinct clients and exact distinct shipments per destination region and month."""
    cur = (current_records(shipments).where(F.col("departed_at").isNotNull())
           .select("shipment_id", "client_id", month_start("departed_at").alias("month")))
    dest = routes.select("route_id", F.col("destination_id").alias("place_id")).join(
        places.select("place_id", F.col("region").alias("dest_region")), "place_id")
    rows = (cur.join(distinct_links(shipment_routes), "shipment_id").join(dest, "route_id")
            .select("dest_region", "month", "shipment_id", "client_id").distinct())
    return (rows.groupBy("dest_region", "month")
            .agg(F.approx_count_distinct("client_id", DISTINCT_RSD).alias("clients_approx"),
                 F.count("*").alias("shipments")))


def heavy_routes(shipment_routes: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all link rows (repeats count).

    Per-route counts are combined map-side, so the shuffle carries one
    counter per route and task; the total is the sum of those counters,
    attached through a one-row broadcast. Counts are exact.
    """
    counts = shipment_routes.groupBy("route_id").agg(F.count("*").alias("count_approx"))
    total = counts.agg(F.sum("count_approx").alias("_total")).withColumn("_k", F.lit(1))
    return (counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .where(F.col("count_approx") >= F.lit(share) * F.col("_total"))
            .select("route_id", F.col("count_approx").cast("bigint")))


APPROX_HEAVY_ROUTES_SQL = """
SELECT route_id, CAST(COUNT(*) AS BIGINT) AS count_approx FROM shipment_routes GROUP BY route_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM shipment_routes)"""

APPROX_DISTINCT_CLIENTS_EXACT_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL}
SELECT p.region AS dest_region, CAST(date_trunc('month', departed_at) AS DATE) AS month,
       COUNT(DISTINCT cur.client_id) AS clients, COUNT(DISTINCT cur.shipment_id) AS shipments
FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
JOIN places p ON p.place_id = r.destination_id WHERE departed_at IS NOT NULL GROUP BY 1, 2"""


def run_approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["shipments", "shipment_routes"])
    return duration_quantiles(t["shipments"], t["shipment_routes"])


def run_approx_distinct_clients(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["shipments", "shipment_routes", "routes", "places"])
    return distinct_clients(t["shipments"], t["shipment_routes"], t["routes"], t["places"])


def run_approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    return heavy_routes(read_tables(spark, root, ["shipment_routes"])["shipment_routes"])
