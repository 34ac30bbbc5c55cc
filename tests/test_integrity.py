"""Integrity checks report exactly the faults injected into small tables built here."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulage.plans import integrity, quality
from haulage.schema import OPERATIONAL_SCHEMAS, OPERATIONAL_TABLES


@pytest.fixture(scope="module")
def tables(spark):
    rows = {t: [] for t in OPERATIONAL_TABLES}
    rows["places"] = [("P1", "Calle 1", "Ciudad", "Region", "Norte", "1000"),
                      ("P2", "x" * 101, "Otra", "Region", "Sur", None)]          # address over 100 bytes
    rows["centers"] = [("CL1", "P1", "Centro"), ("CL2", "P9", "Lejano")]          # P9 is an orphan
    rows["cargo_types"] = [("TC1", "Granel", None)]
    rows["accounts"] = [("C1", "P1", "Cliente", "123456789", 5551234, "Empresa"),
                        ("C1", "P2", "Repetido", None, None, None),              # repeated key
                        ("C2", "", "Vacío", None, 10 ** 15, None)]               # empty place, phone too big
    rows["vehicles"] = [("AAAA11", "Camión", "M1", Decimal("20.00"), 3.5, "Operativo")]
    rows["workers"] = [("W1", "Ana", "Soto", "A5", None, "Activo", "Conductor Principal")]
    rows["routes"] = [("R1", "P1", "P2", "Ciudad - Otra", 100, 2, 5000, None)]
    rows["shipments"] = [("D1", "C1", "AAAA11", None, None, None, None, Decimal("1.00"), "Entregado", None,
                          10, 100, 200, 300, None),
                         (None, "C1", "ZZZZ99", None, None, None, None, None, None, None, None, None,
                          None, None, None)]                                     # null key, unknown plate
    rows["shipment_cargo"] = [("D1", "TC1"), ("D1", "TC1")]                      # repeated pair
    rows["shipment_routes"] = [("D1", "R1")]
    rows["shipment_crew"] = [("D1", "W1"), ("D7", "W1")]                         # D7 is an orphan
    return {t: spark.createDataFrame(rows[t], OPERATIONAL_SCHEMAS[t]) for t in OPERATIONAL_TABLES}


def test_primary_keys(tables):
    got = {tuple(r) for r in integrity.primary_key_violations(tables).collect()}
    assert got == {("accounts", "C1", 2), ("shipments", "", 1), ("shipment_cargo", "D1|TC1", 2)}


def test_foreign_keys(tables):
    got = {tuple(r) for r in integrity.foreign_key_orphans(tables).collect()}
    assert got == {("centers", "place_id", "P9", 1), ("accounts", "place_id", "", 1),
                   ("shipments", "plate", "ZZZZ99", 1), ("shipment_crew", "shipment_id", "D7", 1)}


def test_required_and_bounds(tables):
    nulls = {(r.table_name, r.column_name): r.null_rows for r in integrity.required_column_nulls(tables).collect()}
    assert nulls[("accounts", "place_id")] == 1 and nulls[("shipments", "shipment_id")] == 1
    assert sum(nulls.values()) == 2
    bounds = {(r.table_name, r.column_name): (r.violations, r.max_seen)
              for r in integrity.type_bound_violations(tables).collect()}
    assert bounds == {("places", "address"): (1, 101), ("accounts", "phone"): (1, 10 ** 15)}


def test_validation_blocks_publishing(tables):
    report = integrity.validation_report(tables)
    bad = {(r.check_name, r.table_name, r.columns): r.violations
           for r in report.where(F.col("violations") > 0).collect()}
    assert bad[("pk", "accounts", "client_id")] == 2 and bad[("fk", "shipments", "plate")] == 1
    assert report.count() == len({(r.check_name, r.table_name, r.columns) for r in report.collect()})
    with pytest.raises(integrity.ValidationFailed):
        integrity.assert_valid(report)


def test_load_rejects_and_merges(spark, tables, tmp_path):
    _, counts = quality.load_operational_tables(spark, _write(tables, tmp_path / "raw"), str(tmp_path / "store"))
    got = {r.table_name: (r.rows_read, r.rows_written, r.rows_rejected) for r in counts.collect()}
    assert got["accounts"] == (3, 2, 1)          # the empty place becomes null and is rejected
    assert got["shipments"] == (2, 1, 1)
    assert got["shipment_cargo"] == (2, 1, 0)    # the repeated pair is merged


def _write(tables, folder):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
