"""Load and data-quality jobs: the typed operational store, feed de-duplication, label spellings,
column profiles, stable client keys, fact-load rejects and route fan-out.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.functions.columns import blank_to_null
from haulage.functions.text import canonical
from haulage.operators.current import CURRENT_SHIPMENTS_CTE_SQL, current_records, distinct_links
from haulage.operators.keys import dense_key_table
from haulage.plans.integrity import validation_report
from haulage.plans.warehouse import CALENDAR_DAYS, DEFAULT_AS_OF, costs_fit, dim_client, dim_route, dim_vehicle
from haulage.schema import (
    LINK_TABLES, OPERATIONAL_SCHEMAS, OPERATIONAL_TABLES, PRIMARY_KEYS, REQUIRED_REFERENCES,
    SHIPMENT_COLUMNS,
)
from haulage.session import warehouse_root
from haulage.sources import snapshots
from haulage.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------------------------------------
# The typed operational store


def normalize_blanks(df: DataFrame) -> DataFrame:
    """Empty strings become null in every text column; nothing else changes."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[blank_to_null(c).alias(c) if c in text else F.col(c) for c in df.columns])


def reject_reason(table: str) -> Column | None:
    """Why a row cannot be loaded: a null key part or a null required reference."""
    checks = [(c, "null_key") for c in PRIMARY_KEYS[table]] + \
             [(c, "null_reference") for c in REQUIRED_REFERENCES.get(table, ())]
    reason = None
    for c, label in reversed(checks):
        reason = F.when(F.col(c).isNull(), F.lit(f"{label}:{c}")).otherwise(reason) if reason is not None \
            else F.when(F.col(c).isNull(), F.lit(f"{label}:{c}"))
    return reason


def prepare_table(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to write, rejected rows with a reason) for one raw table.

    The rejected rows are found by plain comparisons of the stored columns, which reach the Parquet scan: it reads only
    the row groups that can hold such a row.
    """
    needed = (*PRIMARY_KEYS[table], *REQUIRED_REFERENCES.get(table, ()))
    lacking = reduce(Column.__or__, [F.col(c).isNull() | (F.col(c) == "") for c in needed])
    rejected = normalize_blanks(df.where(lacking)).select(
        F.lit(table).alias("table_name"), reject_reason(table).alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
    kept = normalize_blanks(df).where(reject_reason(table).isNull())
    if table == "shipments":
        kept = current_records(kept)
    elif table in LINK_TABLES:
        kept = distinct_links(kept)
    return kept, rejected


def load_operational_tables(spark: SparkSession, source: str, target: str,
                            require_valid: bool = True) -> tuple[str, DataFrame]:
    """Read the eleven raw tables with their declared schemas, normalize, reject, de-duplicate and
    write them as a new store snapshot under ``target``; publish it once every table is written.

    The validation report of the written store is stored beside it
    (``validation.parquet``). A store with any violation (an orphan reference,
    say) is written but not published, so readers keep the previous one;
    ``require_valid=False`` publishes it all the same.

    Returns the run id and one row per table: rows read, written and rejected. A stored table
    whose schema differs from the declared one fails the whole load before anything is written.
    """
    raw = {name: read_table(spark, source, name) for name in OPERATIONAL_TABLES}
    run_id = snapshots.new_run_id()
    folder = snapshots.snapshot_dir(target, run_id)
    prepared = {name: prepare_table(name, raw[name]) for name in OPERATIONAL_TABLES}
    rejected = _union([bad for _, bad in prepared.values()])
    snapshots.write_tables({name: kept for name, (kept, _) in prepared.items()} | {"quarantine": rejected}, folder, together=True)
    quarantine = spark.read.parquet(f"{folder}/quarantine.parquet").groupBy("table_name").count()
    rej = {r["table_name"]: r["count"] for r in quarantine.collect()}
    stored = snapshots.read_folder(spark, folder, OPERATIONAL_TABLES)
    read, written = snapshots.row_counts(raw), snapshots.row_counts(stored)
    counts = [(name, read[name], written[name], rej.get(name, 0)) for name in OPERATIONAL_TABLES]
    validation_report(stored).write.mode("overwrite").parquet(f"{folder}/validation.parquet")
    if require_valid and not spark.read.parquet(f"{folder}/validation.parquet").where("violations > 0").isEmpty():
        log.warning("load %s has violations and is not published; see %s/validation.parquet", run_id, folder)
    else:
        snapshots.publish(spark, target, run_id)
    return run_id, spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def run_load_operational_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables under ``root`` into the store under the session's warehouse folder."""
    return load_operational_tables(spark, root, warehouse_root(spark).rstrip("/") + "/operational")[1]


def _load_sql() -> str:
    parts = []
    for t in OPERATIONAL_TABLES:
        cols = OPERATIONAL_SCHEMAS[t].fieldNames()
        need = list(PRIMARY_KEYS[t]) + list(REQUIRED_REFERENCES.get(t, ()))
        ok = " AND ".join(f"nullif({c}, '') IS NOT NULL" for c in need)
        if t == "shipments":
            written = f"(SELECT COUNT(DISTINCT shipment_id) FROM shipments WHERE {ok})"
        elif t in LINK_TABLES:
            written = f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t} WHERE {ok}))"
        else:
            written = f"(SELECT COUNT(*) FROM {t} WHERE {ok})"
        parts.append(f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS rows_read, "
                     f"CAST({written} AS BIGINT) AS rows_written, "
                     f"CAST((SELECT COUNT(*) FROM {t} WHERE NOT ({ok})) AS BIGINT) AS rows_rejected")
    return "\nUNION ALL\n".join(parts)


LOAD_OPERATIONAL_TABLES_SQL = _load_sql()


# ---------------------------------------------------------------------------------------------
# The shipment feed


def run_current_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One current record per shipment, all columns unchanged."""
    return current_records(read_table(spark, root, "shipments"))


def duplicate_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments held by two or more rows: rows, distinct rows (nulls equal) and the update span.

    Identical rows are grouped first, so each shipment's versions are counted
    with two hash aggregations and no sort.
    """
    versions = shipments.groupBy(*SHIPMENT_COLUMNS).agg(F.count("*").alias("copies"))
    return (versions.groupBy("shipment_id")
            .agg(F.sum("copies").cast("bigint").alias("row_count"),
                 F.count("*").cast("bigint").alias("distinct_rows"),
                 F.min("updated_at").alias("first_updated_at"),
                 F.max("updated_at").alias("last_updated_at"))
            .where(F.col("row_count") >= 2))


DUPLICATE_SHIPMENT_REPORT_SQL = f"""
SELECT shipment_id, CAST(SUM(copies) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       MIN(updated_at) AS first_updated_at, MAX(updated_at) AS last_updated_at
FROM (SELECT {", ".join(SHIPMENT_COLUMNS)}, COUNT(*) AS copies FROM shipments GROUP BY ALL)
GROUP BY shipment_id HAVING SUM(copies) >= 2
"""


def run_duplicate_shipment_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_shipments(read_table(spark, root, "shipments"))


# ---------------------------------------------------------------------------------------------
# Label spellings

# The label columns whose spellings vary in case, blanks and Unicode form.
LABEL_COLUMNS = (("places", "region"), ("places", "city"), ("places", "zone"),
                 ("accounts", "client_type"), ("vehicles", "vehicle_type"), ("vehicles", "status"),
                 ("workers", "role"), ("shipments", "status"))


def label_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Canonical label forms held by two or more distinct stored spellings.

    Each column is first reduced to its distinct values with their row
    counts, so the Python normalizer sees one row per spelling, never one per
    row of the table.
    """
    frames = []
    for table, column in LABEL_COLUMNS:
        spellings = (tables[table].where(F.col(column).isNotNull())
                     .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")))
        frames.append(spellings.withColumn("canonical", canonical("value"))
                      .groupBy("canonical")
                      .agg(F.count("*").cast("bigint").alias("spellings"),
                           F.sum("n").cast("bigint").alias("row_count"))
                      .where(F.col("spellings") >= 2)
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                              "canonical", "spellings", "row_count"))
    return _union(frames)


LABEL_VARIANTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, canonical, CAST(COUNT(*) AS BIGINT) AS spellings, "
    f"CAST(SUM(n) AS BIGINT) AS row_count FROM (SELECT {c} AS value, COUNT(*) AS n, "
    f"lower(regexp_replace(trim(nfc_normalize({c}), ' '), ' +', ' ', 'g')) AS canonical "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) GROUP BY canonical HAVING COUNT(*) >= 2"
    for t, c in LABEL_COLUMNS)


def run_label_variants(spark: SparkSession, root: str) -> DataFrame:
    return label_variants(read_tables(spark, root, ["places", "accounts", "vehicles", "workers", "shipments"]))


# ---------------------------------------------------------------------------------------------
# Column profiles


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, approximate distinct values, and min and max as text.

    One aggregation pass per table computes every column's figures; the
    distinct count is a HyperLogLog++ sketch (1% relative error), so the pass
    needs no shuffle of values. Strings compare in binary order.
    """
    frames = []
    for name in OPERATIONAL_TABLES:
        df = tables[name]
        cells = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                          F.count("*").cast("bigint").alias("row_count"),
                          F.count_if(F.col(c).isNull()).cast("bigint").alias("null_count"),
                          F.approx_count_distinct(c, 0.01).cast("bigint").alias("distinct_approx"),
                          F.min(c).cast("string").alias("min_value"),
                          F.max(c).cast("string").alias("max_value")) for c in df.columns]
        frames.append(df.agg(F.array(*cells).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
    return _union(frames)


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    return table_profile(read_tables(spark, root))


# ---------------------------------------------------------------------------------------------
# Stable client keys


def client_keys(accounts: DataFrame) -> DataFrame:
    """Each distinct client id with its rank from 1 in binary order, whatever the partitioning."""
    return dense_key_table(accounts, "client_id", "client_key")


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT client_id, CAST(row_number() OVER (ORDER BY client_id) AS BIGINT) AS client_key
FROM (SELECT DISTINCT client_id FROM accounts WHERE client_id IS NOT NULL)
"""


def run_assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    return client_keys(read_table(spark, root, "accounts"))


# ---------------------------------------------------------------------------------------------
# Shipments the fact load leaves out


def fact_load_rejects(tables: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current shipments with no fact row and the first reason that applies.

    Reasons, in order: no_departure, outside_calendar, unknown_client,
    unknown_vehicle, no_route (no route link whose route has a dimension row),
    cost_too_large (a cost, or their sum, does not fit its column).
    Each lookup is a join against distinct ids, so the flags cost one
    shuffle each and never repeat a shipment.
    """
    t = tables
    cur = current_records(t["shipments"]).select("shipment_id", "client_id", "plate", "departed_at", costs_fit().alias("_fits"))
    start = as_of - dt.timedelta(days=CALENDAR_DAYS - 1)
    clients = dim_client(t["accounts"], t["places"]).select("client_id").distinct() \
        .withColumn("_client", F.lit(True))
    vehicles = dim_vehicle(t["vehicles"]).select("plate").distinct().withColumn("_vehicle", F.lit(True))
    routed = (distinct_links(t["shipment_routes"])
              .join(dim_route(t["routes"], t["places"], t["centers"], t["accounts"])
                    .select("route_id").distinct(), "route_id", "left_semi")
              .select("shipment_id").distinct().withColumn("_route", F.lit(True)))
    day = F.to_date("departed_at")
    flagged = (cur.join(clients, "client_id", "left").join(vehicles, "plate", "left")
               .join(routed, "shipment_id", "left"))
    reason = (F.when(F.col("departed_at").isNull(), F.lit("no_departure"))
              .when((day < F.lit(start)) | (day > F.lit(as_of)), F.lit("outside_calendar"))
              .when(F.col("_client").isNull(), F.lit("unknown_client"))
              .when(F.col("_vehicle").isNull(), F.lit("unknown_vehicle"))
              .when(F.col("_route").isNull(), F.lit("no_route"))
              .when(~F.col("_fits"), F.lit("cost_too_large")))
    return (flagged.select("shipment_id", reason.alias("reason"), "departed_at")
            .where(F.col("reason").isNotNull()))


FACT_LOAD_REJECTS_SQL = f"""
WITH {CURRENT_SHIPMENTS_CTE_SQL},
dr AS (SELECT DISTINCT r.route_id FROM routes r JOIN places po ON po.place_id = r.origin_id
       JOIN places pd ON pd.place_id = r.destination_id),
routed AS (SELECT DISTINCT sr.shipment_id FROM sr JOIN dr ON dr.route_id = sr.route_id),
dc AS (SELECT DISTINCT a.client_id FROM accounts a JOIN places p ON p.place_id = a.place_id),
x AS (
    SELECT cur.shipment_id, cur.departed_at,
           CASE WHEN cur.departed_at IS NULL THEN 'no_departure'
                WHEN CAST(cur.departed_at AS DATE) < DATE '2025-12-31' - INTERVAL {CALENDAR_DAYS - 1} DAY
                  OR CAST(cur.departed_at AS DATE) > DATE '2025-12-31' THEN 'outside_calendar'
                WHEN cur.client_id NOT IN (SELECT client_id FROM dc) THEN 'unknown_client'
                WHEN cur.plate NOT IN (SELECT plate FROM vehicles WHERE plate IS NOT NULL) THEN 'unknown_vehicle'
                WHEN cur.shipment_id NOT IN (SELECT shipment_id FROM routed) THEN 'no_route' END AS reason
    FROM cur)
SELECT shipment_id, reason, departed_at FROM x WHERE reason IS NOT NULL
"""


def run_fact_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    return fact_load_rejects(read_tables(spark, root))


# ---------------------------------------------------------------------------------------------
# Routes whose shared places repeat dimension rows


def route_fanout(routes: DataFrame, places: DataFrame, centers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Routes with both places whose clients and centres make more than one dimension row."""
    dest_clients = accounts.groupBy(F.col("place_id").alias("destination_id")).agg(
        F.count("*").alias("dest_clients"))
    dest_centers = centers.groupBy(F.col("place_id").alias("destination_id")).agg(
        F.count("*").alias("dest_centers"))
    origin_centers = centers.groupBy(F.col("place_id").alias("origin_id")).agg(
        F.count("*").alias("origin_centers"))
    ids = places.select("place_id")
    both = (routes.select("route_id", "origin_id", "destination_id")
            .join(ids.withColumnRenamed("place_id", "origin_id"), "origin_id", "left_semi")
            .join(ids.withColumnRenamed("place_id", "destination_id"), "destination_id", "left_semi"))
    counts = (both.join(dest_clients, "destination_id", "left").join(dest_centers, "destination_id", "left")
              .join(origin_centers, "origin_id", "left")
              .select("route_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("dest_clients", "dest_centers", "origin_centers")]))
    rows = reduce(lambda a, b: a * b, [F.greatest(F.col(c), F.lit(1))
                                       for c in ("dest_clients", "dest_centers", "origin_centers")])
    return counts.withColumn("dim_rows", rows.cast("bigint")).where(F.col("dim_rows") > 1)


ROUTE_FANOUT_AUDIT_SQL = """
WITH c AS (SELECT r.route_id,
                  (SELECT COUNT(*) FROM accounts a WHERE a.place_id = r.destination_id) AS dest_clients,
                  (SELECT COUNT(*) FROM centers x WHERE x.place_id = r.destination_id) AS dest_centers,
                  (SELECT COUNT(*) FROM centers x WHERE x.place_id = r.origin_id) AS origin_centers
           FROM routes r
           WHERE r.origin_id IN (SELECT place_id FROM places) AND r.destination_id IN (SELECT place_id FROM places))
SELECT route_id, CAST(dest_clients AS BIGINT) AS dest_clients, CAST(dest_centers AS BIGINT) AS dest_centers,
       CAST(origin_centers AS BIGINT) AS origin_centers,
       CAST(greatest(dest_clients, 1) * greatest(dest_centers, 1) * greatest(origin_centers, 1) AS BIGINT) AS dim_rows
FROM c WHERE greatest(dest_clients, 1) * greatest(dest_centers, 1) * greatest(origin_centers, 1) > 1
"""


def run_route_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["routes", "places", "centers", "accounts"])
    return route_fanout(t["routes"], t["places"], t["centers"], t["accounts"])
