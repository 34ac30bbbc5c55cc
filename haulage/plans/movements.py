"""Who travels together, where vehicles drive empty, and the dashboard cube of shipments."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.columns import total_cost
from haulage.operators.current import CURRENT_SHIPMENTS_CTE_SQL, current_records, distinct_links
from haulage.operators.neighbours import with_previous
from haulage.plans.warehouse import ROLES
from haulage.sources.tables import read_tables


def crew_pairings(shipments: DataFrame, shipment_crew: DataFrame, workers: DataFrame) -> DataFrame:
    """Trips of each lead driver with each assistant, with the first and last departure day.

    Roles count only as the warehouse spells them. A trip with several drivers or assistants counts for every pair.
    """
    lead, assistant = ROLES
    crew = distinct_links(shipment_crew).join(workers.select("worker_id", "role"), "worker_id")
    drivers = crew.where(F.col("role") == lead).select("shipment_id", F.col("worker_id").alias("driver_id"))
    assistants = crew.where(F.col("role") == assistant).select("shipment_id", F.col("worker_id").alias("assistant_id"))
    trips = current_records(shipments).select("shipment_id", F.to_date("departed_at").alias("day")).where("day IS NOT NULL")
    return (trips.join(drivers, "shipment_id").join(assistants, "shipment_id").groupBy("driver_id", "assistant_id")
            .agg(F.count("*").alias("trips"), F.min("day").alias("first_trip"), F.max("day").alias("last_trip")))


CREW_PAIRINGS_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL},
crew AS (SELECT shipment_id, worker_id, role FROM sw JOIN workers USING (worker_id))
SELECT d.worker_id AS driver_id, a.worker_id AS assistant_id, COUNT(*) AS trips,
       CAST(MIN(departed_at) AS DATE) AS first_trip, CAST(MAX(departed_at) AS DATE) AS last_trip
FROM cur JOIN crew d USING (shipment_id) JOIN crew a USING (shipment_id)
WHERE departed_at IS NOT NULL AND d.role = '{ROLES[0]}' AND a.role = '{ROLES[1]}' GROUP BY 1, 2"""


def empty_moves(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame, places: DataFrame) -> DataFrame:
    """Moves of vehicles from the end of one trip to another place where the next one starts, by region.

    Both trips need exactly one route, and the first must have arrived by the second's departure. Other trips
    still separate their neighbours.
    """
    one = (distinct_links(shipment_routes).groupBy("shipment_id")
           .agg(F.count("*").alias("links"), F.min("route_id").alias("route_id")).where("links = 1")
           .join(routes.select("route_id", "origin_id", "destination_id"), "route_id")
           .select("shipment_id", "origin_id", "destination_id"))
    trips = (current_records(shipments).where(F.col("departed_at").isNotNull())
             .select("plate", "departed_at", "shipment_id", "arrived_at").join(one, "shipment_id", "left"))
    pairs = with_previous(trips, "plate", ["departed_at", "shipment_id"], F.to_date("departed_at"), "before")
    moves = (pairs.where((F.col("before.arrived_at") <= F.col("departed_at")) & (F.col("before.destination_id") != F.col("origin_id")))
             .groupBy(F.col("before.destination_id").alias("from_id"), F.col("origin_id").alias("to_id"), "plate")
             .agg(F.count("*").alias("moves")))
    region = lambda side: places.select(F.col("place_id").alias(f"{side}_id"), F.col("region").alias(f"{side}_region"))
    return (moves.join(region("from"), "from_id", "left").join(region("to"), "to_id", "left").groupBy("from_region", "to_region")
            .agg(F.sum("moves").alias("empty_moves"), F.count_distinct("plate").alias("vehicles")))


EMPTY_MOVES_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL},
one AS (SELECT shipment_id, MIN(route_id) AS route_id FROM sr GROUP BY 1 HAVING COUNT(*) = 1),
t AS (SELECT plate, departed_at, origin_id,
             lag(arrived_at) OVER trips AS left_at, lag(destination_id) OVER trips AS left_from
      FROM cur LEFT JOIN one USING (shipment_id) LEFT JOIN routes USING (route_id) WHERE departed_at IS NOT NULL
      WINDOW trips AS (PARTITION BY plate ORDER BY departed_at, shipment_id))
SELECT a.region AS from_region, b.region AS to_region, COUNT(*) AS empty_moves, COUNT(DISTINCT plate) AS vehicles
FROM t LEFT JOIN places a ON a.place_id = left_from LEFT JOIN places b ON b.place_id = origin_id
WHERE left_at <= departed_at AND left_from <> origin_id GROUP BY 1, 2"""


CUBE = ("year", "client_type", "origin_region", "dest_region")


def shipment_cube(shipments: DataFrame, accounts: DataFrame, shipment_routes: DataFrame, routes: DataFrame,
                  places: DataFrame) -> DataFrame:
    """Departed shipments, tons and cost for every subset of year, client type, origin and destination region.

    A shipment with several routes may have several regions, yet counts once in each row. So it is first listed
    once for each distinct region, and pair of regions, that it has. After that all figures are plain sums: the
    subtotals by year and client type are added up from the aggregated rows, not from shipments.
    """
    end = lambda side, name: places.select(F.col("place_id").alias(side), F.col("region").alias(name))
    regions = (routes.select("route_id", "origin_id", "destination_id").join(end("origin_id", "origin_region"), "origin_id", "left")
               .join(end("destination_id", "dest_region"), "destination_id", "left"))
    ends = (distinct_links(shipment_routes).join(regions, "route_id", "left").groupBy("shipment_id")
            .agg(F.collect_set(F.struct("origin_region", "dest_region")).alias("ends")))
    none = F.lit(None).cast("string")
    ends_or_none = F.coalesce("ends", F.array(F.struct(none.alias("origin_region"), none.alias("dest_region"))))

    def entry(by_origin: bool, by_dest: bool, origin, dest):
        return F.struct(F.lit(by_origin).alias("by_origin"), F.lit(by_dest).alias("by_dest"),
                        origin.alias("origin_region"), dest.alias("dest_region"))

    listed = F.concat(
        F.array(entry(False, False, none, none)),
        F.transform(F.array_distinct(F.col("ends.origin_region")), lambda x: entry(True, False, x, none)),
        F.transform(F.array_distinct(F.col("ends.dest_region")), lambda x: entry(False, True, none, x)),
        F.transform("ends", lambda x: entry(True, True, x["origin_region"], x["dest_region"])))
    base = (current_records(shipments).where(F.col("departed_at").isNotNull())
            .select("shipment_id", "client_id", F.year("departed_at").alias("year"), "weight_tons", total_cost().alias("cost"))
            .join(accounts.select("client_id", "client_type"), "client_id", "left").join(ends, "shipment_id", "left")
            .withColumn("ends", ends_or_none).select("year", "client_type", "weight_tons", "cost", F.explode(listed).alias("at"))
            .groupBy("year", "client_type", "at")
            .agg(F.count("*").alias("n"), F.sum("weight_tons").alias("tons"), F.sum(F.col("cost").cast("decimal(38,0)")).alias("cost")))
    subsets = F.array(*[F.struct(F.lit(y).alias("by_year"), F.lit(c).alias("by_client")) for y, c in product((True, False), repeat=2)])
    shown = [F.when(F.col(flag), F.lit(name)) for flag, name in zip(("by.by_year", "by.by_client", "at.by_origin", "at.by_dest"), CUBE)]
    return (base.withColumn("by", F.explode(subsets))
            .select(F.concat_ws(",", *shown).alias("grouped_by"), F.when(F.col("by.by_year"), F.col("year")).alias("year"),
                    F.when(F.col("by.by_client"), F.col("client_type")).alias("client_type"), "at.origin_region", "at.dest_region",
                    "n", "tons", "cost")
            .groupBy("grouped_by", *CUBE)
            .agg(F.sum("n").alias("shipments"), F.sum("tons").cast("decimal(20,2)").alias("total_tons"),
                 F.sum("cost").cast("decimal(38,0)").alias("total_cost")))


SHIPMENT_CUBE_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL},
b AS (SELECT cur.shipment_id, weight_tons, year(departed_at) AS year, client_type, o.region AS origin_region, d.region AS dest_region,
             coalesce(toll_cost, 0) + coalesce(fuel_cost, 0) + coalesce(other_cost, 0) AS cost
      FROM cur LEFT JOIN accounts USING (client_id) LEFT JOIN sr ON sr.shipment_id = cur.shipment_id LEFT JOIN routes r USING (route_id)
      LEFT JOIN places o ON o.place_id = r.origin_id LEFT JOIN places d ON d.place_id = r.destination_id
      WHERE departed_at IS NOT NULL),
f AS (SELECT * FROM (VALUES (true), (false)) w(w), (VALUES (true), (false)) x(x), (VALUES (true), (false)) y(y), (VALUES (true), (false)) z(z)),
g AS (SELECT DISTINCT concat_ws(',', CASE WHEN w THEN 'year' END, CASE WHEN x THEN 'client_type' END,
                                CASE WHEN y THEN 'origin_region' END, CASE WHEN z THEN 'dest_region' END) AS grouped_by,
             CASE WHEN w THEN year END AS year, CASE WHEN x THEN client_type END AS client_type,
             CASE WHEN y THEN origin_region END AS origin_region, CASE WHEN z THEN dest_region END AS dest_region,
             shipment_id, weight_tons, cost FROM b, f)
SELECT grouped_by, year, client_type, origin_region, dest_region, COUNT(*) AS shipments,
       CAST(SUM(weight_tons) AS DECIMAL(20,2)) AS total_tons, CAST(SUM(cost) AS DECIMAL(38,0)) AS total_cost
FROM g GROUP BY ALL"""


def run_crew_pairings(spark: SparkSession, root: str) -> DataFrame:
    return crew_pairings(**read_tables(spark, root, ["shipments", "shipment_crew", "workers"]))


def run_empty_moves(spark: SparkSession, root: str) -> DataFrame:
    return empty_moves(**read_tables(spark, root, ["shipments", "shipment_routes", "routes", "places"]))


def run_shipment_cube(spark: SparkSession, root: str) -> DataFrame:
    return shipment_cube(**read_tables(spark, root, ["shipments", "accounts", "shipment_routes", "routes", "places"]))
