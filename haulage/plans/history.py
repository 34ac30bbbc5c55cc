"""Reports over the recorded history of routes and of clients' places.

A history table has one row per recorded state, from when it holds. Rows may come late, repeat, or share a time;
of rows that share one, the greatest in column order (nulls lowest) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.functions.columns import trip_seconds
from haulage.operators.current import CURRENT_SHIPMENTS_CTE_SQL, current_records, distinct_links
from haulage.operators.keys import with_dense_key
from haulage.plans.warehouse import CENTER_TYPE, CLIENT_TYPE, UNKNOWN_TYPE
from haulage.sources.tables import read_tables

FOREVER = "9999-12-31"


def daily_states(changes: DataFrame, key: str, at: str) -> DataFrame:
    """The state of each ``key`` from day ``since`` up to, but not on, day ``until``."""
    values = [c for c in changes.columns if c not in (key, at)]
    last = changes.groupBy(key, F.to_date(at).alias("since")).agg(F.max(F.struct(at, *values)).alias("state"))
    until = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return last.select(key, "since", F.coalesce(until, F.lit(FOREVER).cast("date")).alias("until"),
                       *[F.col(f"state.{c}").alias(c) for c in values])


def client_presence(account_moves: DataFrame) -> DataFrame:
    """Unbroken spans of days, per place, on which at least one client is there.

    Clients that arrive on one day are reduced to the one that stays longest first, so a place has at most as many
    rows as days, however many clients it has.
    """
    stays = (daily_states(account_moves, "client_id", "moved_at").where(F.col("place_id").isNotNull())
             .groupBy("place_id", "since").agg(F.max("until").alias("until")))
    order = Window.partitionBy("place_id").orderBy("since")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (stays.withColumn("opens", F.coalesce(F.col("since") > before, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("opens").over(order)).groupBy("place_id", "span")
            .agg(F.min("since").alias("present_from"), F.max("until").alias("present_until")).drop("span"))


ROUTE_VALUES = ("destination_id", "route_name", "est_km", "est_hours", "est_toll")


def route_key_history(route_changes: DataFrame, account_moves: DataFrame, centers: DataFrame) -> DataFrame:
    """The route dimension with validity dates: a row for each run of days on which nothing about a route changes.

    The destination type of a day follows from the clients at the destination on that day. ``valid_to`` is null
    for the row that still holds.
    """
    states = daily_states(route_changes, "route_id", "changed_at")
    meets = ((F.col("destination_id") == F.col("place_id")) & (F.col("present_from") < F.col("until"))
             & (F.col("present_until") > F.col("since")))
    moment = lambda day, client: F.struct(day.alias("day"), F.lit(client).alias("client"))
    moments = F.array(
        moment(F.col("since"), False),
        moment(F.greatest("since", "present_from"), True),
        moment(F.when(F.col("present_until") < F.col("until"), F.col("present_until")), False))
    known = F.when(F.col("present_from").isNull(), F.slice(moments, 1, 1)).otherwise(moments)
    days = (states.join(client_presence(account_moves), meets, "left")
            .select("route_id", *ROUTE_VALUES, F.explode(known).alias("m")).where(F.col("m.day").isNotNull())
            .groupBy("route_id", *ROUTE_VALUES, F.col("m.day").alias("valid_from")).agg(F.max("m.client").alias("client")))
    places = centers.select(F.col("place_id").alias("destination_id"), F.lit(True).alias("center")).distinct()
    typed = days.join(places, "destination_id", "left").withColumn(
        "dest_type", F.when(F.col("client"), F.lit(CLIENT_TYPE)).when(F.col("center"), F.lit(CENTER_TYPE)).otherwise(F.lit(UNKNOWN_TYPE)))
    order = Window.partitionBy("route_id").orderBy("valid_from")
    values = F.struct(*ROUTE_VALUES, "dest_type")
    runs = (typed.withColumn("same", values.eqNullSafe(F.lag(values).over(order))).where(~F.col("same"))
            .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(order), 1)))
    keyed = with_dense_key(runs, ["route_id", "valid_from"], "route_key")
    return keyed.select("route_key", "route_id", "valid_from", "valid_to", *ROUTE_VALUES, "dest_type")


# Works out every route and client on every single day.
ROUTE_KEY_HISTORY_SQL = f"""WITH
rv AS (SELECT * FROM (SELECT *, CAST(changed_at AS DATE) AS day, row_number() OVER (
           PARTITION BY route_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, destination_id DESC NULLS LAST,
           route_name DESC NULLS LAST, est_km DESC NULLS LAST, est_hours DESC NULLS LAST, est_toll DESC NULLS LAST) AS n
       FROM route_changes) WHERE n = 1),
cv AS (SELECT * FROM (SELECT *, CAST(moved_at AS DATE) AS day, row_number() OVER (
           PARTITION BY client_id, CAST(moved_at AS DATE) ORDER BY moved_at DESC, place_id DESC NULLS LAST) AS n
       FROM account_moves) WHERE n = 1),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(day) FROM rv), (SELECT MAX(day) FROM (SELECT day FROM rv UNION ALL SELECT day FROM cv)),
                                            INTERVAL 1 DAY)) AS DATE) AS d),
present AS (SELECT DISTINCT g.d, cv.place_id FROM (SELECT d, client_id FROM days, (SELECT DISTINCT client_id FROM cv)) g
            ASOF JOIN cv ON g.client_id = cv.client_id AND g.d >= cv.day WHERE cv.place_id IS NOT NULL),
daily AS (SELECT g.route_id, g.d, destination_id, route_name, est_km, est_hours, est_toll
          FROM (SELECT d, route_id FROM days, (SELECT DISTINCT route_id FROM rv)) g
          ASOF JOIN rv ON g.route_id = rv.route_id AND g.d >= rv.day),
typed AS (SELECT daily.*, CASE WHEN p.d IS NOT NULL THEN '{CLIENT_TYPE}'
                 WHEN destination_id IN (SELECT place_id FROM centers) THEN '{CENTER_TYPE}' ELSE '{UNKNOWN_TYPE}' END AS dest_type
          FROM daily LEFT JOIN present p ON p.d = daily.d AND p.place_id = destination_id),
starts AS (SELECT * FROM (SELECT *, row(destination_id, route_name, est_km, est_hours, est_toll, dest_type) AS v,
                                 lag(v) OVER (PARTITION BY route_id ORDER BY d) AS w FROM typed) WHERE v IS DISTINCT FROM w)
SELECT row_number() OVER (ORDER BY route_id, d) AS route_key, route_id, d AS valid_from,
       CAST(lead(d) OVER (PARTITION BY route_id ORDER BY d) - INTERVAL 1 DAY AS DATE) AS valid_to,
       destination_id, route_name, est_km, est_hours, est_toll, dest_type FROM starts"""


def estimate_revisions(route_changes: DataFrame) -> DataFrame:
    """Each run of a route's records with equal estimated hours, from its first record until the next run's."""
    values = [c for c in route_changes.columns if c not in ("route_id", "changed_at")]
    order = Window.partitionBy("route_id").orderBy("changed_at")
    states = (route_changes.groupBy("route_id", "changed_at").agg(F.max(F.struct(*values)).alias("state"))
              .select("route_id", "changed_at", F.struct("state.est_hours").alias("estimate")))
    return (states.withColumn("same", F.col("estimate").eqNullSafe(F.lag("estimate").over(order))).where(~F.col("same"))
            .select("route_id", F.col("changed_at").alias("in_force_from"), F.lead("changed_at").over(order).alias("in_force_until"),
                    "estimate.est_hours"))


def estimate_revision_accuracy(shipments: DataFrame, shipment_routes: DataFrame, route_changes: DataFrame) -> DataFrame:
    """How far trips missed the estimated hours that held when they departed, for each revision of an estimate."""
    trips = (current_records(shipments).select("shipment_id", "departed_at", trip_seconds().alias("seconds"))
             .where(F.col("seconds").isNotNull()).join(distinct_links(shipment_routes), "shipment_id"))
    in_force = (F.col("departed_at") >= F.col("in_force_from")) & (
        F.col("in_force_until").isNull() | (F.col("departed_at") < F.col("in_force_until")))
    return (trips.join(estimate_revisions(route_changes), "route_id").where(in_force)
            .groupBy("route_id", "in_force_from", "est_hours")
            .agg(F.count("*").alias("trips"), (F.avg("seconds") / 3600.0).alias("avg_actual_hours"),
                 (F.avg(F.abs(F.col("seconds") - 3600 * F.col("est_hours"))) / 3600.0).alias("avg_miss_hours")))


ESTIMATE_REVISION_ACCURACY_SQL = f"""WITH {CURRENT_SHIPMENTS_CTE_SQL},
rv AS (SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY route_id, changed_at ORDER BY destination_id DESC NULLS LAST, route_name DESC NULLS LAST,
           est_km DESC NULLS LAST, est_hours DESC NULLS LAST, est_toll DESC NULLS LAST) AS n FROM route_changes) WHERE n = 1),
marked AS (SELECT route_id, changed_at, est_hours, row_number() OVER w AS i,
                  lag(est_hours) OVER w IS DISTINCT FROM est_hours AS changed FROM rv
           WINDOW w AS (PARTITION BY route_id ORDER BY changed_at)),
revisions AS (SELECT route_id, changed_at AS in_force_from, est_hours FROM marked WHERE changed OR i = 1),
trips AS (SELECT route_id, departed_at, date_diff('second', departed_at, arrived_at) AS seconds
          FROM cur JOIN sr USING (shipment_id) WHERE arrived_at > departed_at)
SELECT t.route_id, in_force_from, est_hours, COUNT(*) AS trips, AVG(seconds) / 3600.0 AS avg_actual_hours,
       AVG(abs(seconds - 3600 * est_hours)) / 3600.0 AS avg_miss_hours
FROM trips t ASOF JOIN revisions r ON t.route_id = r.route_id AND t.departed_at >= r.in_force_from GROUP BY 1, 2, 3"""


def run_route_key_history(spark: SparkSession, root: str) -> DataFrame:
    return route_key_history(**read_tables(spark, root, ["route_changes", "account_moves", "centers"]))


def run_estimate_revision_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return estimate_revision_accuracy(**read_tables(spark, root, ["shipments", "shipment_routes", "route_changes"]))
