"""Declared schemas of the operational and warehouse tables, with their keys, references and limits.

Every read goes through these StructTypes: nothing is inferred. The key,
reference, required-column and width specs drive the integrity checks; the
widths live here rather than in the Spark types because a cast to
``varchar(n)`` checks nothing, and so that a caller can widen a limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OPERATIONAL_SCHEMAS: dict[str, T.StructType] = {
    "places": _struct(("place_id", S), ("address", S), ("city", S), ("region", S),
                      ("zone", S), ("postal_code", S)),
    "centers": _struct(("center_id", S), ("place_id", S), ("center_name", S)),
    "cargo_types": _struct(("cargo_type_id", S), ("cargo_type_name", S), ("description", S)),
    "accounts": _struct(("client_id", S), ("place_id", S), ("client_name", S), ("tax_id", S),
                        ("phone", L), ("client_type", S)),
    "vehicles": _struct(("plate", S), ("vehicle_type", S), ("model", S),
                        ("capacity_tons", T.DecimalType(5, 2)), ("fuel_rate", T.DoubleType()),
                        ("status", S)),
    "workers": _struct(("worker_id", S), ("first_name", S), ("last_name", S), ("license", S),
                       ("phone", L), ("status", S), ("role", S)),
    "routes": _struct(("route_id", S), ("origin_id", S), ("destination_id", S), ("route_name", S),
                      ("est_km", I), ("est_hours", I), ("est_toll", I), ("notes", S)),
    "shipments": _struct(("shipment_id", S), ("client_id", S), ("plate", S),
                         ("planned_departure", TS), ("planned_arrival", TS),
                         ("departed_at", TS), ("arrived_at", TS),
                         ("weight_tons", T.DecimalType(10, 2)), ("status", S), ("notes", S),
                         ("fuel_used", I), ("fuel_cost", L), ("toll_cost", I), ("other_cost", L),
                         ("updated_at", TS)),
    "shipment_cargo": _struct(("shipment_id", S), ("cargo_type_id", S)),
    "shipment_routes": _struct(("shipment_id", S), ("route_id", S)),
    "shipment_crew": _struct(("shipment_id", S), ("worker_id", S)),
}

MONEY = T.DecimalType(12, 2)
HOURS = T.DecimalType(10, 2)

# The warehouse: seven dimensions, the shipment fact and its bridges to crew and cargo.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _struct(("date_key", L), ("day", T.DateType()), ("year", I), ("month", I), ("month_name", S), ("quarter", I),
                        ("weekday", S)),
    "dim_vehicle": _struct(("vehicle_key", L), ("plate", S), ("vehicle_type", S), ("model", S),
                           ("capacity_tons", T.DecimalType(5, 2))),
    "dim_cargo_type": _struct(("cargo_type_key", L), ("cargo_type_id", S), ("cargo_type_name", S)),
    "dim_worker": _struct(("worker_key", L), ("worker_id", S), ("full_name", S), ("license", S)),
    "dim_role": _struct(("role_key", L), ("role", S)),
    "dim_client": _struct(("client_key", L), ("client_id", S), ("client_name", S), ("client_type", S), ("city", S), ("region", S)),
    "dim_route": _struct(("route_key", L), ("route_id", S), ("route_name", S), ("est_km", I), ("origin_center", S),
                         ("origin_city", S), ("origin_region", S), ("dest_city", S), ("dest_zone", S), ("dest_region", S),
                         ("dest_type", S)),
    "fact_shipment": _struct(("shipment_key", L), ("date_key", L), ("client_key", L), ("vehicle_key", L), ("route_key", L),
                             ("shipment_id", S), ("day", T.DateType()), ("client_id", S), ("plate", S), ("route_id", S),
                             ("est_hours", HOURS), ("actual_hours", HOURS), ("est_toll", MONEY), ("toll_cost", MONEY),
                             ("fuel_cost", MONEY), ("other_cost", MONEY), ("total_cost", MONEY)),
    "bridge_worker": _struct(("shipment_key", L), ("worker_key", L), ("role_key", L), ("shipment_id", S), ("worker_id", S),
                             ("role", S)),
    "bridge_cargo": _struct(("shipment_key", L), ("cargo_type_key", L), ("shipment_id", S), ("cargo_type_id", S),
                            ("weight_tons", T.DecimalType(10, 2))),
}

# Recorded changes over time; not part of an operational load.
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "route_changes": _struct(("route_id", S), ("changed_at", TS), ("destination_id", S), ("route_name", S),
                             ("est_km", I), ("est_hours", I), ("est_toll", I)),
    "account_moves": _struct(("client_id", S), ("moved_at", TS), ("place_id", S)),
}

# Master tables first, then the tables that refer to them: the order a load writes them in.
OPERATIONAL_TABLES: tuple[str, ...] = tuple(OPERATIONAL_SCHEMAS)
LINK_TABLES: tuple[str, ...] = ("shipment_cargo", "shipment_routes", "shipment_crew")

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "places": ("place_id",),
    "centers": ("center_id",),
    "cargo_types": ("cargo_type_id",),
    "accounts": ("client_id",),
    "vehicles": ("plate",),
    "workers": ("worker_id",),
    "routes": ("route_id",),
    "shipments": ("shipment_id",),
    "shipment_cargo": ("shipment_id", "cargo_type_id"),
    "shipment_routes": ("shipment_id", "route_id"),
    "shipment_crew": ("shipment_id", "worker_id"),
}


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: ``child.column`` must match ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


REFERENCES: tuple[Reference, ...] = (
    Reference("centers", "place_id", "places", "place_id"),
    Reference("accounts", "place_id", "places", "place_id"),
    Reference("routes", "origin_id", "places", "place_id"),
    Reference("routes", "destination_id", "places", "place_id"),
    Reference("shipments", "client_id", "accounts", "client_id"),
    Reference("shipments", "plate", "vehicles", "plate"),
    Reference("shipment_cargo", "shipment_id", "shipments", "shipment_id"),
    Reference("shipment_cargo", "cargo_type_id", "cargo_types", "cargo_type_id"),
    Reference("shipment_routes", "shipment_id", "shipments", "shipment_id"),
    Reference("shipment_routes", "route_id", "routes", "route_id"),
    Reference("shipment_crew", "shipment_id", "shipments", "shipment_id"),
    Reference("shipment_crew", "worker_id", "workers", "worker_id"),
)

# Non-key columns that must be present; together with the key columns they are the required set.
REQUIRED_REFERENCES: dict[str, tuple[str, ...]] = {
    "centers": ("place_id",),
    "accounts": ("place_id",),
    "routes": ("origin_id", "destination_id"),
    "shipments": ("client_id", "plate"),
}


def required_columns(table: str) -> tuple[str, ...]:
    """Key columns first, then the required references, without repeats."""
    cols = list(PRIMARY_KEYS[table])
    for col in REQUIRED_REFERENCES.get(table, ()):
        if col not in cols:
            cols.append(col)
    return tuple(cols)


# Width limits of text columns, in UTF-8 bytes. Id columns are widened from the declared
# 6 or 9 bytes to 12 so that ids can grow with the data.
ID_BYTES = 12
TEXT_BYTES: dict[str, dict[str, int]] = {
    "places": {"place_id": ID_BYTES, "address": 100, "city": 50, "region": 50, "zone": 15,
               "postal_code": 15},
    "centers": {"center_id": ID_BYTES, "place_id": ID_BYTES, "center_name": 50},
    "cargo_types": {"cargo_type_id": ID_BYTES, "cargo_type_name": 30, "description": 500},
    "accounts": {"client_id": ID_BYTES, "place_id": ID_BYTES, "client_name": 50, "tax_id": 9,
                 "client_type": 20},
    "vehicles": {"plate": ID_BYTES, "vehicle_type": 30, "model": 30, "status": 30},
    "workers": {"worker_id": ID_BYTES, "first_name": 30, "last_name": 30, "license": 3,
                "status": 30, "role": 20},
    "routes": {"route_id": ID_BYTES, "origin_id": ID_BYTES, "destination_id": ID_BYTES,
               "route_name": 50, "notes": 500},
    "shipments": {"shipment_id": ID_BYTES, "client_id": ID_BYTES, "plate": ID_BYTES,
                  "status": 30, "notes": 500},
    "shipment_cargo": {"shipment_id": ID_BYTES, "cargo_type_id": ID_BYTES},
    "shipment_routes": {"shipment_id": ID_BYTES, "route_id": ID_BYTES},
    "shipment_crew": {"shipment_id": ID_BYTES, "worker_id": ID_BYTES},
}

# Whole-number limits: the absolute value must stay below the bound.
NUMBER_BOUNDS: dict[str, dict[str, int]] = {
    "accounts": {"phone": 10**15},
    "workers": {"phone": 10**15},
    "routes": {"est_km": 10**6, "est_hours": 10**5, "est_toll": 10**7},
    "shipments": {"fuel_used": 10**5, "fuel_cost": 10**15, "toll_cost": 10**7,
                  "other_cost": 10**10},
}

SHIPMENT_COLUMNS: tuple[str, ...] = tuple(OPERATIONAL_SCHEMAS["shipments"].fieldNames())
