"""Operational analytics over current shipments: client, route, vehicle and crew figures.

All start from ``current_records`` and distinct link pairs. Sums and counts
are taken on ids before descriptive lookups; windows run over already
aggregated rows (a region's days, a client's months), never over raw
shipments of one hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.functions.columns import elapsed_seconds, month_start, total_cost, trip_seconds
from haulage.operators.current import CURRENT_SHIPMENTS_CTE_SQL, current_records, distinct_links
from haulage.operators.intervals import overlapping_pairs
from haulage.operators.quantiles import group_medians
from haulage.plans.warehouse import CALENDAR_DAYS, DEFAULT_AS_OF
from haulage.session import ensure_checkpoint_dir, warehouse_root
from haulage.sources.snapshots import new_run_id
from haulage.sources.tables import read_tables

W = "WITH " + CURRENT_SHIPMENTS_CTE_SQL
_TRIP_SECS_SQL = ("CASE WHEN date_diff('second', departed_at, arrived_at) > 0 "
                  "THEN date_diff('second', departed_at, arrived_at) END")
_COST_SQL = "(coalesce(toll_cost, 0) + coalesce(fuel_cost, 0) + coalesce(other_cost, 0))"


def _departed(shipments: DataFrame) -> DataFrame:
    return current_records(shipments).where(F.col("departed_at").isNotNull())


def _dest_regions(routes: DataFrame, places: DataFrame) -> DataFrame:
    """route_id → region of its destination place, for routes whose destination exists."""
    return routes.select("route_id", F.col("destination_id").alias("place_id")).join(
        places.select("place_id", F.col("region").alias("dest_region")), "place_id").drop("place_id")


# ---------------------------------------------------------------------------------------------


def monthly_client_kpis(shipments: DataFrame) -> DataFrame:
    """Shipments, tons, cost and average trip hours per client and departure month."""
    cur = _departed(shipments)
    return (cur.groupBy("client_id", month_start("departed_at").alias("month"))
            .agg(F.count("*").alias("shipments"),
                 F.sum("weight_tons").cast("decimal(20,2)").alias("total_tons"),
                 F.sum(total_cost()).cast("bigint").alias("total_cost"),
                 (F.avg(trip_seconds()) / 3600.0).alias("avg_trip_hours")))


MONTHLY_CLIENT_KPIS_SQL = f"""{W}
SELECT client_id, CAST(date_trunc('month', departed_at) AS DATE) AS month, COUNT(*) AS shipments,
       CAST(SUM(weight_tons) AS DECIMAL(20,2)) AS total_tons, CAST(SUM({_COST_SQL}) AS BIGINT) AS total_cost,
       AVG({_TRIP_SECS_SQL}) / 3600.0 AS avg_trip_hours
FROM cur WHERE departed_at IS NOT NULL GROUP BY 1, 2"""


def on_time_rate_by_route(shipments: DataFrame, shipment_routes: DataFrame, grace_minutes: int = 30) -> DataFrame:
    """Share of trips arriving at most ``grace_minutes`` after plan, per linked route and month."""
    cur = (_departed(shipments).where(F.col("arrived_at").isNotNull() & F.col("planned_arrival").isNotNull())
           .select("shipment_id", month_start("departed_at").alias("month"),
                   (F.col("arrived_at") <= F.col("planned_arrival") + F.expr(f"INTERVAL {grace_minutes} MINUTES"))
                   .alias("on_time")))
    return (cur.join(distinct_links(shipment_routes), "shipment_id")
            .groupBy("route_id", "month")
            .agg(F.count("*").alias("eligible"), F.count_if("on_time").alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("eligible")))


ON_TIME_RATE_BY_ROUTE_SQL = f"""{W}
SELECT sr.route_id, CAST(date_trunc('month', departed_at) AS DATE) AS month, COUNT(*) AS eligible,
       COUNT(*) FILTER (WHERE arrived_at <= planned_arrival + INTERVAL 30 MINUTE) AS on_time,
       (COUNT(*) FILTER (WHERE arrived_at <= planned_arrival + INTERVAL 30 MINUTE)) / COUNT(*) AS on_time_rate
FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id
WHERE departed_at IS NOT NULL AND arrived_at IS NOT NULL AND planned_arrival IS NOT NULL
GROUP BY 1, 2"""


def vehicle_load_factor(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Average weight over capacity and overloads per known vehicle and departure month."""
    cur = _departed(shipments).select("plate", month_start("departed_at").alias("month"), "weight_tons")
    rows = cur.join(vehicles.select("plate", "capacity_tons"), "plate")
    measured = (F.col("weight_tons").isNotNull() & F.col("capacity_tons").isNotNull()
                & (F.col("capacity_tons") > 0))
    factor = F.col("weight_tons").cast("double") / F.col("capacity_tons").cast("double")
    return (rows.groupBy("plate", "month")
            .agg(F.count("*").alias("shipments"), F.count_if(measured).alias("measured"),
                 F.avg(F.when(measured, factor)).alias("avg_load_factor"),
                 F.count_if(measured & (F.col("weight_tons") > F.col("capacity_tons"))).alias("overloads")))


VEHICLE_LOAD_FACTOR_SQL = f"""{W}
SELECT cur.plate, CAST(date_trunc('month', departed_at) AS DATE) AS month, COUNT(*) AS shipments,
       COUNT(*) FILTER (WHERE weight_tons IS NOT NULL AND capacity_tons > 0) AS measured,
       AVG(CASE WHEN weight_tons IS NOT NULL AND capacity_tons > 0
                THEN CAST(weight_tons AS DOUBLE) / CAST(capacity_tons AS DOUBLE) END) AS avg_load_factor,
       COUNT(*) FILTER (WHERE weight_tons IS NOT NULL AND capacity_tons > 0 AND weight_tons > capacity_tons) AS overloads
FROM cur JOIN vehicles v ON v.plate = cur.plate WHERE departed_at IS NOT NULL GROUP BY 1, 2"""


def crew_workload(shipments: DataFrame, shipment_crew: DataFrame) -> DataFrame:
    """Trips, driving hours and working days per linked crew member and departure month."""
    cur = _departed(shipments).select("shipment_id", month_start("departed_at").alias("month"),
                                      F.to_date("departed_at").alias("day"), trip_seconds().alias("secs"))
    return (cur.join(distinct_links(shipment_crew), "shipment_id")
            .groupBy("worker_id", "month")
            .agg(F.count("*").alias("trips"),
                 (F.coalesce(F.sum("secs"), F.lit(0)) / 3600.0).alias("trip_hours"),
                 F.count_distinct("day").alias("work_days")))


CREW_WORKLOAD_SQL = f"""{W}
SELECT sw.worker_id, CAST(date_trunc('month', departed_at) AS DATE) AS month, COUNT(*) AS trips,
       coalesce(SUM({_TRIP_SECS_SQL}), 0) / 3600.0 AS trip_hours,
       COUNT(DISTINCT CAST(departed_at AS DATE)) AS work_days
FROM cur JOIN sw ON sw.shipment_id = cur.shipment_id WHERE departed_at IS NOT NULL GROUP BY 1, 2"""


def cost_per_km_by_route(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame) -> DataFrame:
    """Actual cost per estimated kilometre of each existing route with departed shipments."""
    cur = _departed(shipments).select("shipment_id", total_cost().alias("cost"))
    per_route = (cur.join(distinct_links(shipment_routes), "shipment_id").groupBy("route_id")
                 .agg(F.count("*").alias("shipments"), F.sum("cost").cast("bigint").alias("total_cost")))
    out = per_route.join(routes.select("route_id", "est_km"), "route_id")
    km = F.col("shipments") * F.col("est_km")
    return out.withColumn("cost_per_km", F.when(F.col("est_km") != 0, F.col("total_cost") / km))


COST_PER_KM_BY_ROUTE_SQL = f"""{W}
SELECT sr.route_id, COUNT(*) AS shipments, CAST(SUM({_COST_SQL}) AS BIGINT) AS total_cost, r.est_km,
       CASE WHEN r.est_km <> 0 THEN SUM({_COST_SQL}) / (COUNT(*) * r.est_km) END AS cost_per_km
FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
WHERE departed_at IS NOT NULL GROUP BY sr.route_id, r.est_km"""


def toll_variance_by_route(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean actual toll against each existing route's estimated toll."""
    cur = current_records(shipments).where(F.col("toll_cost").isNotNull()).select("shipment_id", "toll_cost")
    per_route = (cur.join(distinct_links(shipment_routes), "shipment_id").groupBy("route_id")
                 .agg(F.count("*").alias("trips"), F.sum("toll_cost").alias("_sum")))
    out = per_route.join(routes.select("route_id", "est_toll"), "route_id")
    return out.select("route_id", "trips", (F.col("_sum") / F.col("trips")).alias("avg_toll"), "est_toll",
                      ((F.col("_sum") - F.col("est_toll") * F.col("trips")) / F.col("trips")).alias("avg_toll_gap"))


TOLL_VARIANCE_BY_ROUTE_SQL = f"""{W}
SELECT sr.route_id, COUNT(*) AS trips, AVG(toll_cost) AS avg_toll, r.est_toll,
       AVG(toll_cost - r.est_toll) AS avg_toll_gap
FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
WHERE toll_cost IS NOT NULL GROUP BY sr.route_id, r.est_toll"""


def fuel_efficiency_by_vehicle(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame,
                               vehicles: DataFrame) -> DataFrame:
    """Estimated kilometres per litre used, per known vehicle, beside its rated consumption.

    Kilometres add up over a shipment's routes; its litres count once. Each
    shipment is reduced to one row first, then the vehicle totals are taken.
    """
    cur = (_departed(shipments).where(F.col("fuel_used") > 0)
           .select("shipment_id", "plate", "fuel_used"))
    km = routes.where(F.col("est_km").isNotNull()).select("route_id", "est_km")
    per_ship = (distinct_links(shipment_routes).join(km, "route_id")
                .groupBy("shipment_id").agg(F.sum("est_km").alias("km")))
    rows = cur.join(per_ship, "shipment_id").join(vehicles.select("plate", "fuel_rate"), "plate")
    return (rows.groupBy("plate", "fuel_rate")
            .agg(F.count("*").alias("trips"), F.sum("km").cast("bigint").alias("km"),
                 F.sum("fuel_used").cast("bigint").alias("litres"))
            .select("plate", "trips", "km", "litres", (F.col("km") / F.col("litres")).alias("km_per_litre"),
                    "fuel_rate"))


FUEL_EFFICIENCY_BY_VEHICLE_SQL = f"""{W},
s AS (SELECT cur.shipment_id, cur.plate, cur.fuel_used, SUM(r.est_km) AS km
      FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
      WHERE departed_at IS NOT NULL AND fuel_used > 0 AND r.est_km IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT s.plate, COUNT(*) AS trips, CAST(SUM(km) AS BIGINT) AS km, CAST(SUM(fuel_used) AS BIGINT) AS litres,
       SUM(km) / SUM(fuel_used) AS km_per_litre, v.fuel_rate
FROM s JOIN vehicles v ON v.plate = s.plate GROUP BY s.plate, v.fuel_rate"""


def region_flow_matrix(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame,
                       places: DataFrame) -> DataFrame:
    """Shipments, links and tons from each origin region to each destination region."""
    cur = current_records(shipments).select("shipment_id", "weight_tons")
    pairs = (routes.select("route_id", "origin_id", "destination_id")
             .join(places.select(F.col("place_id").alias("origin_id"), F.col("region").alias("origin_region")),
                   "origin_id")
             .join(places.select(F.col("place_id").alias("destination_id"), F.col("region").alias("dest_region")),
                   "destination_id")
             .select("route_id", "origin_region", "dest_region"))
    rows = cur.join(distinct_links(shipment_routes), "shipment_id").join(pairs, "route_id")
    per_ship = (rows.groupBy("origin_region", "dest_region", "shipment_id")
                .agg(F.count("*").alias("links"), F.sum("weight_tons").alias("tons")))
    return (per_ship.groupBy("origin_region", "dest_region")
            .agg(F.count("*").alias("shipments"), F.sum("links").cast("bigint").alias("links"),
                 F.sum("tons").cast("decimal(20,2)").alias("total_tons")))


REGION_FLOW_MATRIX_SQL = f"""{W}
SELECT po.region AS origin_region, pd.region AS dest_region, COUNT(DISTINCT cur.shipment_id) AS shipments,
       COUNT(*) AS links, CAST(SUM(weight_tons) AS DECIMAL(20,2)) AS total_tons
FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
JOIN places po ON po.place_id = r.origin_id JOIN places pd ON pd.place_id = r.destination_id
GROUP BY 1, 2"""


def cargo_mix_by_region(shipments: DataFrame, shipment_cargo: DataFrame, shipment_routes: DataFrame,
                        routes: DataFrame, places: DataFrame) -> DataFrame:
    """Share of each cargo type among the shipments with cargo going to each destination region."""
    cur = current_records(shipments).select("shipment_id")
    dest = (cur.join(distinct_links(shipment_routes), "shipment_id")
            .join(_dest_regions(routes, places), "route_id")
            .select("shipment_id", "dest_region").distinct())
    carried = dest.join(distinct_links(shipment_cargo), "shipment_id")
    per_type = (carried.select("dest_region", "cargo_type_id", "shipment_id").distinct()
                .groupBy("dest_region", "cargo_type_id").agg(F.count("*").alias("shipments")))
    totals = (carried.select("dest_region", "shipment_id").distinct()
              .groupBy("dest_region").agg(F.count("*").alias("total")))
    return (per_type.join(totals, per_type["dest_region"].eqNullSafe(totals["dest_region"]))
            .select(per_type["dest_region"], "cargo_type_id", "shipments", "total")
            .withColumn("share", F.col("shipments") / F.col("total")))


CARGO_MIX_BY_REGION_SQL = f"""{W},
d AS (SELECT DISTINCT cur.shipment_id, p.region AS dest_region
      FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
      JOIN places p ON p.place_id = r.destination_id),
c AS (SELECT d.dest_region, sc.cargo_type_id, d.shipment_id FROM d JOIN sc ON sc.shipment_id = d.shipment_id),
t AS (SELECT dest_region, COUNT(DISTINCT shipment_id) AS total FROM c GROUP BY 1)
SELECT c.dest_region, c.cargo_type_id, COUNT(DISTINCT c.shipment_id) AS shipments, t.total,
       COUNT(DISTINCT c.shipment_id) / t.total AS share
FROM c JOIN t ON t.dest_region IS NOT DISTINCT FROM c.dest_region GROUP BY 1, 2, 4"""


def rolling_30day_tonnage(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame,
                          places: DataFrame, days: int = 30) -> DataFrame:
    """Tons and shipments to each destination region over the ``days`` days ending on each departure day.

    A shipment departs on one day, so its distinct count per window is the
    sum of per-day distinct counts; the window then runs over one row per
    region and day.
    """
    cur = _departed(shipments).select("shipment_id", "weight_tons", F.to_date("departed_at").alias("day"))
    rows = cur.join(distinct_links(shipment_routes), "shipment_id").join(_dest_regions(routes, places), "route_id")
    per_day = (rows.groupBy("dest_region", "day")
               .agg(F.sum("weight_tons").alias("tons"), F.count_distinct("shipment_id").alias("ships")))
    span = (Window.partitionBy("dest_region").orderBy(F.unix_date("day"))
            .rangeBetween(-(days - 1), 0))
    return per_day.select("dest_region", "day",
                          F.coalesce(F.sum("tons").over(span), F.lit(0)).cast("decimal(20,2)").alias("tons_30d"),
                          F.sum("ships").over(span).cast("bigint").alias("shipments_30d"))


ROLLING_30DAY_TONNAGE_SQL = f"""{W},
rows AS (SELECT p.region AS dest_region, CAST(departed_at AS DATE) AS day, cur.shipment_id, weight_tons
         FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
         JOIN places p ON p.place_id = r.destination_id WHERE departed_at IS NOT NULL),
days AS (SELECT DISTINCT dest_region, day FROM rows)
SELECT d.dest_region, d.day, CAST(coalesce(SUM(r.weight_tons), 0) AS DECIMAL(20,2)) AS tons_30d,
       COUNT(DISTINCT r.shipment_id) AS shipments_30d
FROM days d JOIN rows r ON r.dest_region IS NOT DISTINCT FROM d.dest_region
 AND r.day BETWEEN d.day - INTERVAL 29 DAY AND d.day
GROUP BY 1, 2"""


def client_recency(shipments: DataFrame, accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First and last departure, departed shipments, their tons and days since the last, per account."""
    per_client = (_departed(shipments).groupBy("client_id")
                  .agg(F.min(F.to_date("departed_at")).alias("first_departure"),
                       F.max(F.to_date("departed_at")).alias("last_departure"),
                       F.count("*").alias("shipments"),
                       F.sum("weight_tons").cast("decimal(20,2)").alias("total_tons")))
    return (accounts.select("client_id").join(per_client, "client_id", "left")
            .select("client_id", "first_departure", "last_departure",
                    F.coalesce("shipments", F.lit(0)).cast("bigint").alias("shipments"), "total_tons",
                    F.date_diff(F.lit(as_of), F.col("last_departure")).cast("int").alias("days_since_last")))


CLIENT_RECENCY_SQL = f"""{W},
g AS (SELECT client_id, MIN(CAST(departed_at AS DATE)) AS first_departure,
             MAX(CAST(departed_at AS DATE)) AS last_departure, COUNT(*) AS shipments,
             CAST(SUM(weight_tons) AS DECIMAL(20,2)) AS total_tons
      FROM cur WHERE departed_at IS NOT NULL GROUP BY 1)
SELECT a.client_id, g.first_departure, g.last_departure, CAST(coalesce(g.shipments, 0) AS BIGINT) AS shipments,
       g.total_tons, CAST(DATE '2025-12-31' - g.last_departure AS INTEGER) AS days_since_last
FROM accounts a LEFT JOIN g ON g.client_id = a.client_id"""


def _trips(shipments: DataFrame) -> DataFrame:
    cur = current_records(shipments)
    return cur.where(F.col("arrived_at") > F.col("departed_at")).select(
        "shipment_id", "plate", F.col("departed_at").alias("start"), F.col("arrived_at").alias("end"))


def vehicle_double_booking(shipments: DataFrame) -> DataFrame:
    """Pairs of trips on one vehicle whose [departure, arrival) intervals overlap."""
    return overlapping_pairs(_trips(shipments), "plate", "shipment_id")


def _double_booking_sql(key: str, source: str) -> str:
    return f"""{W},
t AS ({source})
SELECT a.{key}, a.shipment_id AS first_id, b.shipment_id AS second_id,
       CAST(floor(date_diff('second', greatest(a.departed_at, b.departed_at), least(a.arrived_at, b.arrived_at)) / 60)
            AS BIGINT) AS overlap_minutes
FROM t a JOIN t b ON a.{key} = b.{key} AND a.shipment_id < b.shipment_id
 AND a.departed_at < b.arrived_at AND b.departed_at < a.arrived_at"""


VEHICLE_DOUBLE_BOOKING_SQL = _double_booking_sql(
    "plate", "SELECT shipment_id, plate, departed_at, arrived_at FROM cur WHERE arrived_at > departed_at")


def worker_double_booking(shipments: DataFrame, shipment_crew: DataFrame) -> DataFrame:
    """Pairs of trips on which one crew member is booked at overlapping times."""
    crew = _trips(shipments).join(distinct_links(shipment_crew), "shipment_id")
    return overlapping_pairs(crew, "worker_id", "shipment_id")


WORKER_DOUBLE_BOOKING_SQL = _double_booking_sql(
    "worker_id", "SELECT cur.shipment_id, sw.worker_id, departed_at, arrived_at FROM cur "
                 "JOIN sw ON sw.shipment_id = cur.shipment_id WHERE arrived_at > departed_at")


def vehicle_idle_days(spark: SparkSession, shipments: DataFrame, vehicles: DataFrame,
                      as_of: dt.date = DEFAULT_AS_OF, days: int = CALENDAR_DAYS) -> DataFrame:
    """Days without a departure per vehicle and calendar month, idle vehicles included.

    The months of the calendar are a fixed list (about 60), so each vehicle
    row is expanded over them with ``explode`` rather than a join.
    """
    start = as_of - dt.timedelta(days=days - 1)
    months = []
    m = start.replace(day=1)
    while m <= as_of:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        first, last = max(m, start), min(nxt - dt.timedelta(days=1), as_of)
        months.append((m, (last - first).days + 1))
        m = nxt
    grid = vehicles.select("plate", F.explode(F.array(*[
        F.struct(F.lit(mo).alias("month"), F.lit(n).alias("calendar_days")) for mo, n in months])).alias("m")) \
        .select("plate", "m.month", "m.calendar_days")
    day = F.to_date("departed_at")
    active = (_departed(shipments).select("plate", day.alias("day"))
              .where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(as_of))).distinct()
              .groupBy("plate", F.trunc("day", "month").alias("month")).agg(F.count("*").alias("active_days")))
    return (grid.join(active, ["plate", "month"], "left")
            .select("plate", "month", F.col("calendar_days").cast("int"),
                    F.coalesce("active_days", F.lit(0)).cast("int").alias("active_days"))
            .withColumn("idle_days", (F.col("calendar_days") - F.col("active_days")).cast("int")))


VEHICLE_IDLE_DAYS_SQL = f"""{W},
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-31' - INTERVAL {CALENDAR_DAYS - 1} DAY,
        DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
months AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, COUNT(*) AS calendar_days FROM cal GROUP BY 1),
act AS (SELECT plate, CAST(date_trunc('month', CAST(departed_at AS DATE)) AS DATE) AS month,
               COUNT(DISTINCT CAST(departed_at AS DATE)) AS active_days
        FROM cur WHERE CAST(departed_at AS DATE) IN (SELECT day FROM cal) GROUP BY 1, 2)
SELECT v.plate, m.month, CAST(m.calendar_days AS INTEGER) AS calendar_days,
       CAST(coalesce(a.active_days, 0) AS INTEGER) AS active_days,
       CAST(m.calendar_days - coalesce(a.active_days, 0) AS INTEGER) AS idle_days
FROM vehicles v CROSS JOIN months m LEFT JOIN act a ON a.plate = v.plate AND a.month = m.month"""


def busiest_days(shipments: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest departure days of each month, ties kept."""
    per_day = _departed(shipments).groupBy(F.to_date("departed_at").alias("day")).agg(
        F.count("*").alias("departures"))
    ranked = per_day.withColumn("month", F.trunc("day", "month")).withColumn(
        "rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("departures").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "month", "departures", "rank")


BUSIEST_DAYS_SQL = f"""{W},
d AS (SELECT CAST(departed_at AS DATE) AS day, COUNT(*) AS departures FROM cur WHERE departed_at IS NOT NULL GROUP BY 1),
r AS (SELECT day, CAST(date_trunc('month', day) AS DATE) AS month, departures,
             CAST(RANK() OVER (PARTITION BY date_trunc('month', day) ORDER BY departures DESC) AS INTEGER) AS rank FROM d)
SELECT * FROM r WHERE rank <= 3"""


def month_over_month_growth(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame,
                            places: DataFrame) -> DataFrame:
    """Monthly distinct shipments per destination region against the preceding calendar month."""
    cur = _departed(shipments).select("shipment_id", month_start("departed_at").alias("month"))
    monthly = (cur.join(distinct_links(shipment_routes), "shipment_id").join(_dest_regions(routes, places), "route_id")
               .select("dest_region", "month", "shipment_id").distinct()
               .groupBy("dest_region", "month").agg(F.count("*").alias("shipments")))
    prev = monthly.select(F.col("dest_region").alias("_region"), F.add_months("month", 1).alias("_month"),
                          F.col("shipments").alias("prev_shipments"))
    joined = monthly.join(prev, F.col("dest_region").eqNullSafe(F.col("_region"))
                          & (F.col("month") == F.col("_month")), "left")
    out = joined.select("dest_region", "month", "shipments",
                        F.coalesce("prev_shipments", F.lit(0)).cast("bigint").alias("prev_shipments"))
    return out.withColumn("growth", F.when(F.col("prev_shipments") > 0,
                                           F.col("shipments") / F.col("prev_shipments") - 1))


MONTH_OVER_MONTH_GROWTH_SQL = f"""{W},
m AS (SELECT p.region AS dest_region, CAST(date_trunc('month', departed_at) AS DATE) AS month,
             COUNT(DISTINCT cur.shipment_id) AS shipments
      FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
      JOIN places p ON p.place_id = r.destination_id WHERE departed_at IS NOT NULL GROUP BY 1, 2)
SELECT a.dest_region, a.month, a.shipments, CAST(coalesce(b.shipments, 0) AS BIGINT) AS prev_shipments,
       CASE WHEN b.shipments > 0 THEN a.shipments / b.shipments - 1 END AS growth
FROM m a LEFT JOIN m b ON b.dest_region IS NOT DISTINCT FROM a.dest_region AND b.month = a.month - INTERVAL 1 MONTH"""


def ytd_tonnage_by_client(shipments: DataFrame) -> DataFrame:
    """Tons per client and departure month, with the year-to-date running total."""
    monthly = (_departed(shipments).groupBy("client_id", month_start("departed_at").alias("month"))
               .agg(F.coalesce(F.sum("weight_tons"), F.lit(0)).cast("decimal(20,2)").alias("month_tons")))
    ytd = (Window.partitionBy("client_id", F.year("month")).orderBy("month")
           .rowsBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("ytd_tons", F.sum("month_tons").over(ytd).cast("decimal(20,2)"))


YTD_TONNAGE_BY_CLIENT_SQL = f"""{W},
m AS (SELECT client_id, CAST(date_trunc('month', departed_at) AS DATE) AS month,
             CAST(coalesce(SUM(weight_tons), 0) AS DECIMAL(20,2)) AS month_tons
      FROM cur WHERE departed_at IS NOT NULL GROUP BY 1, 2)
SELECT client_id, month, month_tons,
       CAST(SUM(month_tons) OVER (PARTITION BY client_id, year(month) ORDER BY month) AS DECIMAL(20,2)) AS ytd_tons
FROM m"""


def shipment_wide(shipments: DataFrame, accounts: DataFrame, places: DataFrame, vehicles: DataFrame,
                  shipment_routes: DataFrame, shipment_cargo: DataFrame, shipment_crew: DataFrame) -> DataFrame:
    """One denormalized row per current shipment with client, vehicle and sorted linked ids.

    Each link table is collapsed to one array per shipment before the join,
    so all joins are one-to-one on the shipment id.
    """
    cur = current_records(shipments)

    def ids(links: DataFrame, col: str, name: str) -> DataFrame:
        return links.groupBy("shipment_id").agg(F.array_sort(F.collect_set(col)).alias(name))

    clients = accounts.select("client_id", "client_name", "place_id").join(
        places.select("place_id", F.col("region").alias("client_region")), "place_id", "left").drop("place_id")
    out = (cur.select("shipment_id", "client_id", "plate", "departed_at", "arrived_at", "weight_tons",
                      total_cost().alias("total_cost"),
                      (elapsed_seconds("departed_at", "arrived_at") / 3600.0).alias("trip_hours"))
           .join(ids(shipment_routes, "route_id", "route_ids"), "shipment_id", "left")
           .join(ids(shipment_cargo, "cargo_type_id", "cargo_type_ids"), "shipment_id", "left")
           .join(ids(shipment_crew, "worker_id", "worker_ids"), "shipment_id", "left")
           .join(clients, "client_id", "left")
           .join(vehicles.select("plate", "vehicle_type"), "plate", "left"))
    empty = F.array().cast("array<string>")
    return out.select("shipment_id", "departed_at", "arrived_at", "weight_tons", "total_cost", "client_name",
                      "client_region", "vehicle_type",
                      F.coalesce("route_ids", empty).alias("route_ids"),
                      F.coalesce("cargo_type_ids", empty).alias("cargo_type_ids"),
                      F.coalesce("worker_ids", empty).alias("worker_ids"), "trip_hours")


def write_shipment_wide(wide: DataFrame, path: str) -> None:
    """Store the wide table partitioned by departure month (``departure_month``, null when not departed).

    Rebalancing brings a month's rows together and splits large months, so the number of files follows the size
    of the data, not tasks times months.
    """
    (wide.withColumn("departure_month", F.date_format("departed_at", "yyyy-MM")).hint("rebalance", "departure_month")
     .write.mode("overwrite").partitionBy("departure_month").parquet(path))


SHIPMENT_WIDE_SQL = f"""{W},
ri AS (SELECT shipment_id, list_sort(list(DISTINCT route_id)) AS ids FROM shipment_routes GROUP BY 1),
ci AS (SELECT shipment_id, list_sort(list(DISTINCT cargo_type_id)) AS ids FROM shipment_cargo GROUP BY 1),
wi AS (SELECT shipment_id, list_sort(list(DISTINCT worker_id)) AS ids FROM shipment_crew GROUP BY 1)
SELECT cur.shipment_id, departed_at, arrived_at, weight_tons, CAST({_COST_SQL} AS BIGINT) AS total_cost,
       a.client_name, p.region AS client_region, v.vehicle_type,
       coalesce(ri.ids, []) AS route_ids, coalesce(ci.ids, []) AS cargo_type_ids, coalesce(wi.ids, []) AS worker_ids,
       date_diff('second', departed_at, arrived_at) / 3600.0 AS trip_hours
FROM cur LEFT JOIN accounts a ON a.client_id = cur.client_id LEFT JOIN places p ON p.place_id = a.place_id
LEFT JOIN vehicles v ON v.plate = cur.plate LEFT JOIN ri ON ri.shipment_id = cur.shipment_id
LEFT JOIN ci ON ci.shipment_id = cur.shipment_id LEFT JOIN wi ON wi.shipment_id = cur.shipment_id"""


def monthly_cost_breakdown(shipments: DataFrame, shipment_routes: DataFrame, routes: DataFrame,
                           centers: DataFrame) -> DataFrame:
    """Toll, fuel and other costs per centre at the route's origin and departure month."""
    cur = _departed(shipments).select("shipment_id", month_start("departed_at").alias("month"),
                                      "toll_cost", "fuel_cost", "other_cost")
    origin_centers = routes.select("route_id", F.col("origin_id").alias("place_id")).join(
        centers.select("place_id", "center_id"), "place_id").drop("place_id")
    rows = cur.join(distinct_links(shipment_routes), "shipment_id").join(origin_centers, "route_id")
    return (rows.groupBy("center_id", "month")
            .agg(F.count_distinct("shipment_id").alias("shipments"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n)
                   for c, n in (("toll_cost", "tolls"), ("fuel_cost", "fuel"), ("other_cost", "other"))]))


MONTHLY_COST_BREAKDOWN_SQL = f"""{W}
SELECT c.center_id, CAST(date_trunc('month', departed_at) AS DATE) AS month, COUNT(DISTINCT cur.shipment_id) AS shipments,
       CAST(coalesce(SUM(toll_cost), 0) AS BIGINT) AS tolls, CAST(coalesce(SUM(fuel_cost), 0) AS BIGINT) AS fuel,
       CAST(coalesce(SUM(other_cost), 0) AS BIGINT) AS other
FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id JOIN routes r ON r.route_id = sr.route_id
JOIN centers c ON c.place_id = r.origin_id WHERE departed_at IS NOT NULL GROUP BY 1, 2"""


def cost_outliers(shipments: DataFrame, shipment_routes: DataFrame, min_shipments: int = 20,
                  factor: float = 5.0) -> DataFrame:
    """Shipments whose cost is more than ``factor`` median absolute deviations from their route's median.

    Only routes with at least ``min_shipments`` linked current shipments and a
    positive deviation qualify. Medians are exact (``group_medians``).

    Both median passes and the final comparison read the (route, shipment,
    cost) rows, so they are computed once and stored in the shared
    checkpoint folder: three narrow columns, rather than repeating the
    current-record reduction and the route join for every read.
    """
    ensure_checkpoint_dir(shipments.sparkSession)
    rows = (current_records(shipments).select("shipment_id", total_cost().alias("cost"))
            .join(distinct_links(shipment_routes), "shipment_id")).checkpoint(eager=True)
    med = group_medians(rows, "route_id", "cost").where(F.col("n") >= min_shipments) \
        .select("route_id", F.col("median").alias("route_median"))
    dev = rows.join(med, "route_id").withColumn("_dev", F.abs(F.col("cost") - F.col("route_median")))
    mad = group_medians(dev, "route_id", "_dev").select("route_id", F.col("median").alias("route_mad"))
    return (dev.join(mad, "route_id")
            .where((F.col("route_mad") > 0) & (F.col("_dev") > factor * F.col("route_mad")))
            .select("route_id", "shipment_id", F.col("cost").cast("bigint"), "route_median", "route_mad"))


COST_OUTLIERS_SQL = f"""{W},
rows AS (SELECT sr.route_id, cur.shipment_id, {_COST_SQL} AS cost FROM cur JOIN sr ON sr.shipment_id = cur.shipment_id),
m AS (SELECT route_id, median(cost) AS route_median FROM rows GROUP BY 1 HAVING COUNT(*) >= 20),
d AS (SELECT r.*, m.route_median, abs(r.cost - m.route_median) AS dev FROM rows r JOIN m ON m.route_id = r.route_id),
md AS (SELECT route_id, median(dev) AS route_mad FROM d GROUP BY 1)
SELECT d.route_id, d.shipment_id, CAST(d.cost AS BIGINT) AS cost, CAST(d.route_median AS DOUBLE) AS route_median,
       CAST(md.route_mad AS DOUBLE) AS route_mad
FROM d JOIN md ON md.route_id = d.route_id WHERE md.route_mad > 0 AND d.dev > 5 * md.route_mad"""


# ---------------------------------------------------------------------------------------------
# Entry points


def _t(spark, root, *names):
    return read_tables(spark, root, list(names))


def run_monthly_client_kpis(spark: SparkSession, root: str) -> DataFrame:
    return monthly_client_kpis(_t(spark, root, "shipments")["shipments"])


def run_on_time_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes")
    return on_time_rate_by_route(t["shipments"], t["shipment_routes"])


def run_vehicle_load_factor(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "vehicles")
    return vehicle_load_factor(t["shipments"], t["vehicles"])


def run_crew_workload(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_crew")
    return crew_workload(t["shipments"], t["shipment_crew"])


def run_cost_per_km_by_route(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes", "routes")
    return cost_per_km_by_route(t["shipments"], t["shipment_routes"], t["routes"])


def run_toll_variance_by_route(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes", "routes")
    return toll_variance_by_route(t["shipments"], t["shipment_routes"], t["routes"])


def run_fuel_efficiency_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes", "routes", "vehicles")
    return fuel_efficiency_by_vehicle(t["shipments"], t["shipment_routes"], t["routes"], t["vehicles"])


def run_region_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes", "routes", "places")
    return region_flow_matrix(t["shipments"], t["shipment_routes"], t["routes"], t["places"])


def run_cargo_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_cargo", "shipment_routes", "routes", "places")
    return cargo_mix_by_region(t["shipments"], t["shipment_cargo"], t["shipment_routes"], t["routes"], t["places"])


def run_rolling_30day_tonnage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes", "routes", "places")
    return rolling_30day_tonnage(t["shipments"], t["shipment_routes"], t["routes"], t["places"])


def run_client_recency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "accounts")
    return client_recency(t["shipments"], t["accounts"])


def run_vehicle_double_booking(spark: SparkSession, root: str) -> DataFrame:
    return vehicle_double_booking(_t(spark, root, "shipments")["shipments"])


def run_worker_double_booking(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_crew")
    return worker_double_booking(t["shipments"], t["shipment_crew"])


def run_vehicle_idle_days(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "vehicles")
    return vehicle_idle_days(spark, t["shipments"], t["vehicles"])


def run_busiest_days(spark: SparkSession, root: str) -> DataFrame:
    return busiest_days(_t(spark, root, "shipments")["shipments"])


def run_month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes", "routes", "places")
    return month_over_month_growth(t["shipments"], t["shipment_routes"], t["routes"], t["places"])


def run_ytd_tonnage_by_client(spark: SparkSession, root: str) -> DataFrame:
    return ytd_tonnage_by_client(_t(spark, root, "shipments")["shipments"])


def run_shipment_wide(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide table, store it partitioned by departure month, and return the stored rows."""
    t = read_tables(spark, root)
    wide = shipment_wide(t["shipments"], t["accounts"], t["places"], t["vehicles"], t["shipment_routes"],
                         t["shipment_cargo"], t["shipment_crew"])
    path = f"{warehouse_root(spark).rstrip('/')}/shipment_wide/{new_run_id()}"
    write_shipment_wide(wide, path)
    return spark.read.parquet(path).select(*wide.columns)


def run_monthly_cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes", "routes", "centers")
    return monthly_cost_breakdown(t["shipments"], t["shipment_routes"], t["routes"], t["centers"])


def run_cost_outliers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root, "shipments", "shipment_routes")
    return cost_outliers(t["shipments"], t["shipment_routes"])

