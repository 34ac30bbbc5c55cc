"""Reduce the shipment feed to one current record per shipment, and link tables to distinct pairs.

The feed holds resends (identical rows) and superseded versions (an older
``updated_at``). The current record is the row with the latest
``updated_at``; rows tied on that time are ordered by their columns in
declared order, nulls lowest, and the greatest wins. That order is total,
so the result does not depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.schema import SHIPMENT_COLUMNS

KEY = "shipment_id"


def current_order(columns: tuple[str, ...] = SHIPMENT_COLUMNS, key: str = KEY,
                  version: str = "updated_at") -> list:
    """Latest version first, then the greatest row in column order (nulls lowest)."""
    rest = [c for c in columns if c not in (key, version)]
    return [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]


def current_records(shipments: DataFrame, key: str = KEY, version: str = "updated_at") -> DataFrame:
    """One row per ``key``: its current record, with every input column unchanged.

    One hash shuffle on the shipment id and a sort inside each partition;
    Spark turns ``row_number() = 1`` into a group limit, so each task keeps
    only the leading row of every id it sees. Ids hold a handful of
    versions each, so no partition can be swamped by one id.
    """
    columns = tuple(shipments.columns)
    window = Window.partitionBy(key).orderBy(*current_order(columns, key, version))
    return (shipments.withColumn("_version_rank", F.row_number().over(window))
            .where(F.col("_version_rank") == 1).drop("_version_rank"))


def distinct_links(links: DataFrame, key: str = KEY) -> DataFrame:
    """Each link pair once, hash-partitioned on the shipment id.

    Partitioning on the shipment id alone also satisfies the de-duplication,
    and the later join to the current shipments then needs no second shuffle.
    """
    return links.repartition(key).dropDuplicates()


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, each as often as the other."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# DuckDB reference for the reduction above, as common table expressions that the reports'
# reference queries start from: cur (current shipments) and the three distinct link tables.
_CURRENT_ORDER_SQL = ", ".join(
    ["updated_at DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in SHIPMENT_COLUMNS if c not in ("shipment_id", "updated_at")])
CURRENT_SHIPMENTS_CTE_SQL = f"""
cur AS (
    SELECT {", ".join(SHIPMENT_COLUMNS)}
    FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY {_CURRENT_ORDER_SQL}) AS rn
          FROM shipments)
    WHERE rn = 1),
sr AS (SELECT DISTINCT shipment_id, route_id FROM shipment_routes),
sc AS (SELECT DISTINCT shipment_id, cargo_type_id FROM shipment_cargo),
sw AS (SELECT DISTINCT shipment_id, worker_id FROM shipment_crew)"""

CURRENT_SHIPMENTS_SQL = f"WITH {CURRENT_SHIPMENTS_CTE_SQL}\nSELECT * FROM cur"
