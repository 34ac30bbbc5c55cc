"""Overdue alerts: the stream agrees with a batch query, after a stop too, and every alert is sent once."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same, data_dir, duck, rows_of_spark
from haulage.schema import OPERATIONAL_SCHEMAS
from haulage.streaming import alerts


def _feed(spark, folder, parts):
    """Write each list of made-up versions as the next file of the feed."""
    for i, rows in enumerate(parts):
        full = [(sid, "C1", plate, None, planned, left, arrived, None, None, None, None, None, None, None, at)
                for sid, plate, planned, left, arrived, at in rows]
        spark.createDataFrame(full, OPERATIONAL_SCHEMAS["shipments"]).coalesce(1).write.parquet(f"{folder}/shipments-{i:02d}.parquet")


def hour(n: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(hours=n)


def test_alerts_come_once_and_late_rows_correct_them(spark, tmp_path):
    incoming, target = str(tmp_path / "in"), str(tmp_path / "out")
    left = hour(0)
    parts = [
        [("D1", "V1", hour(5), left, None, hour(1)), ("D2", "V2", hour(2), left, None, hour(1)), ("D3", "V3", hour(9), left, None, hour(2))],
        [("D9", "V9", None, None, None, hour(3))],                     # only the feed's time passes: D2 falls overdue at 3
        [("D1", "V1", hour(5), left, hour(5), hour(5.5)), ("D2", "V2", hour(2), left, hour(4), hour(7))],  # D1 arrives in time; D2 stands
        [("D2", "V2", hour(2), left, hour(2), hour(2.5))],             # a late row: D2 had arrived before it was overdue
        [("D4", "V4", hour(1), left, None, hour(6)), ("D4", "V4", hour(1), left, None, hour(6))],          # captured overdue, and resent
        [("D4", "V5", hour(1), left, None, hour(4))],                  # a late row: D4 was overdue earlier, with another vehicle
        [("D9", "V9", None, None, None, hour(10))],
    ]
    _feed(spark, incoming, parts[:3])
    alerts.run_alerts(spark, incoming, target, files_per_batch=1)
    _feed(spark, str(tmp_path / "rest"), parts)
    for i in range(3, len(parts)):
        os.rename(tmp_path / "rest" / f"shipments-{i:02d}.parquet", f"{incoming}/shipments-{i:02d}.parquet")
    alerts.run_alerts(spark, incoming, target, files_per_batch=1)
    told = [(r.batch_number, r.shipment_id, r.notice, r.plate, r.alert_at) for r in alerts.read_notices(spark, target).collect()]
    assert sorted(told) == [
        (2, "D2", "alert", "V2", hour(3)), (4, "D2", "withdrawn", "V2", hour(3)), (5, "D4", "alert", "V4", hour(6)),
        (6, "D4", "moved", "V5", hour(4)), (7, "D3", "alert", "V3", hour(10))]
    assert {(r.shipment_id, r.alert_at) for r in alerts.overdue(spark, target).collect()} == {("D3", hour(10)), ("D4", hour(4))}


@pytest.mark.parametrize("files", [1, 5])
def test_stream_equals_the_reference_query(spark, tmp_path, files):
    root = data_dir("odd")
    table = pq.read_table(f"{root}/shipments.parquet")
    size = -(-table.num_rows // files)
    os.makedirs(tmp_path / "in")
    for i in range(files):
        pq.write_table(table.slice(i * size, size), tmp_path / "in" / f"shipments-{i}.parquet")
    target = str(tmp_path / "out")
    alerts.run_alerts(spark, str(tmp_path / "in"), target, files_per_batch=1)
    found = alerts.overdue(spark, target)
    assert assert_same(found, duck(root), alerts.OVERDUE_ALERTS_SQL) != 0
    notices = alerts.read_notices(spark, target).collect()
    standing = {}
    for r in sorted(notices, key=lambda r: r.batch_number):
        assert (r.notice == "alert") == (r.shipment_id not in standing)
        standing[r.shipment_id] = r
        if r.notice == "withdrawn":
            del standing[r.shipment_id]
    assert sorted((r.shipment_id, r.alert_at) for r in standing.values()) == sorted((r[0], r[4]) for r in rows_of_spark(found))
