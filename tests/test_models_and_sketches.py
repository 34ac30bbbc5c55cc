"""Models on held-out months, and sketches within their stated error, on the odd tables."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from haulage.functions.columns import trip_seconds
from haulage.operators.current import current_records, distinct_links
from haulage.plans import approximate, quality
from haulage.sources.tables import read_tables


@pytest.fixture(scope="module")
def odd(spark):
    return read_tables(spark, data_dir("odd"))


def test_duration_quantiles_within_rank_tolerance(odd):
    got = {r.route_id: r for r in approximate.duration_quantiles(odd["shipments"], odd["shipment_routes"]).collect()}
    trips = (current_records(odd["shipments"]).select("shipment_id", (trip_seconds() / 3600.0).alias("h"))
             .where("h IS NOT NULL").join(distinct_links(odd["shipment_routes"]), "shipment_id"))
    per = {}
    for r in trips.collect():
        per.setdefault(r.route_id, []).append(r.h)
    assert set(got) == set(per)
    for route, hours in per.items():
        hours.sort()
        n = len(hours)
        tol = max(1, math.ceil(0.01 * n))
        assert got[route].trips == n
        for q, value in ((0.5, got[route].p50_hours), (0.9, got[route].p90_hours)):
            lo = sum(h < value for h in hours) + 1
            hi = sum(h <= value for h in hours)
            target = q * n
            assert lo - tol <= math.ceil(target) <= hi + tol


def test_distinct_clients_and_profile_within_tolerance(spark, odd):
    got = {(r.dest_region, r.month): r for r in approximate.distinct_clients(
        odd["shipments"], odd["shipment_routes"], odd["routes"], odd["places"]).collect()}
    from compare import duck
    exact = duck(data_dir("odd")).execute(approximate.APPROX_DISTINCT_CLIENTS_EXACT_SQL).fetchall()
    assert len(exact) == len(got)
    for region, month, clients, ships in exact:
        r = got[(region, month)]
        assert r.shipments == ships and abs(r.clients_approx - clients) <= max(1, 0.05 * clients)
    profile = quality.table_profile(odd).collect()
    for r in profile:
        true = odd[r.table_name].select(r.column_name).where(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.distinct_approx - true) <= max(1, 0.1 * true)
        assert r.row_count == odd[r.table_name].count()
