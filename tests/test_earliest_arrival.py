"""Earliest arrivals equal a scan of all trips in the order in which they left."""

import datetime as dt

import pytest

from compare import data_dir
from haulage.operators.current import current_records
from haulage.operators.graph import earliest_times
from haulage.plans import network
from haulage.sources.tables import read_tables


def by_scan(place, start, rides):
    at, direct = {}, {}
    for leaves, reaches, a, b in sorted(rides):
        if leaves >= start and (a == place or at.get(a, dt.datetime.max) <= leaves):
            at[b] = min(at.get(b, reaches), reaches)
            if a == place:
                direct[b] = min(direct.get(b, reaches), reaches)
    return {b: (when, direct.get(b)) for b, when in at.items()}


@pytest.mark.parametrize("start", ["2025-06-01 00:00:00", "2025-12-20 00:00:00"])
def test_arrivals_of_the_tables(spark, start):
    t = read_tables(spark, data_dir("odd"), ["shipments", "shipment_routes", "routes", "centers"])
    ends = {r.route_id: (r.origin_id, r.destination_id) for r in t["routes"].collect()}
    ran = {r.shipment_id: (r.departed_at, r.arrived_at) for r in current_records(t["shipments"]).where("arrived_at > departed_at").collect()}
    rides = {(*ran[s], *ends[r]) for s, r in map(tuple, t["shipment_routes"].collect()) if s in ran and r in ends}
    want = {}
    for centre in t["centers"].collect():
        for place, times in by_scan(centre.place_id, dt.datetime.fromisoformat(start), rides).items():
            want[centre.center_id, place] = times
    rows = network.earliest_arrival(t["shipments"], t["shipment_routes"], t["routes"], t["centers"], start).collect()
    assert {(r.center_id, r.place_id): (r.arrival, r.direct_arrival) for r in rows} == want and len(rows) == len(want) > 0


def test_a_change_takes_no_time_but_no_ride_may_be_missed(spark):
    def hour(n):
        return dt.datetime(2025, 6, 1, n)

    rides = [("a", "b", hour(1), hour(3)), ("b", "c", hour(3), hour(4)), ("b", "c", hour(2), hour(3)), ("c", "a", hour(5), hour(6)), ("a", "c", hour(2), hour(9))]
    found = earliest_times(spark.createDataFrame([("s", "a", hour(0))], "source string, node string, since timestamp_ntz"),
                           spark.createDataFrame(rides, "src string, dst string, leaves timestamp_ntz, reaches timestamp_ntz")).collect()
    assert {(r.node, r.arrival, r.direct) for r in found} == {("b", hour(3), hour(3)), ("c", hour(4), hour(9)), ("a", hour(6), None)}
