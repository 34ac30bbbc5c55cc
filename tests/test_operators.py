"""Operators against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from haulage.functions.columns import (
    full_name, guarded_ratio, rounded_hours, shortest_decimal_text, spanish_month_name, spanish_weekday_name,
)
from haulage.operators.current import current_records
from haulage.operators.graph import fewest_hops, least_cost, min_label_components
from haulage.operators.intervals import overlapping_pairs
from haulage.operators.keys import dense_key_table, with_dense_key
from haulage.operators.quantiles import group_medians
from haulage.schema import OPERATIONAL_SCHEMAS

T0 = dt.datetime(2024, 3, 1, 8, 0)


def _shipment(sid, updated, status="Entregado", plate="AAAA11", arrived=None, weight=None, notes=None):
    return (sid, "C000000001", plate, None, None, T0, arrived, weight, status, notes, None, None, None, None, updated)


def test_current_record_prefers_latest_then_greatest_row(spark):
    rows = [
        _shipment("D1", T0, status="En Tránsito"),
        _shipment("D1", T0 + dt.timedelta(days=1), arrived=T0 + dt.timedelta(hours=5)),
        _shipment("D2", T0, notes=None),
        _shipment("D2", T0, notes="b"),          # same time: the greater notes wins over null
        _shipment("D2", T0, notes="a"),
        _shipment("D3", T0), _shipment("D3", T0),  # an exact resend
    ]
    df = spark.createDataFrame(rows, OPERATIONAL_SCHEMAS["shipments"])
    got = {r.shipment_id: r for r in current_records(df.repartition(3)).collect()}
    assert len(got) == 3
    assert got["D1"].arrived_at == T0 + dt.timedelta(hours=5)
    assert got["D2"].notes == "b"
    again = current_records(current_records(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current_records(df).collect()))


def test_dense_keys_are_ranks_whatever_the_split(spark):
    random.seed(7)
    ids = [f"C{random.randrange(10**6):09d}" for _ in range(3000)] + ["CN0001"] * 50 + ["a", "Z", "é"]
    df = spark.createDataFrame([(i,) for i in ids], "client_id string")
    want = {v: k for k, v in enumerate(sorted(set(ids), key=lambda s: s.encode()), start=1)}
    for parts, buckets in ((1, 1), (7, 5), (13, 16)):
        got = dict(dense_key_table(df.repartition(parts), "client_id", "client_key", buckets).collect())
        assert got == want


def test_with_dense_key_on_several_columns(spark):
    rows = [(r, c) for r in ("R1", "R2", "R3") for c in (None, "CL1", "CL2")]
    df = spark.createDataFrame(rows, "route_id string, center_id string")
    got = sorted(with_dense_key(df, ["route_id", "center_id"], "k", buckets=4).collect(), key=lambda r: r.k)
    assert [r.k for r in got] == list(range(1, 10))
    assert [(r.route_id, r.center_id) for r in got] == [
        (r, c) for r in ("R1", "R2", "R3") for c in (None, "CL1", "CL2")]


def test_overlapping_pairs_matches_all_pairs(spark):
    random.seed(3)
    rows = []
    for i in range(400):
        key = "HOT" if i % 3 else f"K{i % 5}"
        start = T0 + dt.timedelta(minutes=random.randrange(0, 60 * 24 * 20))
        length = dt.timedelta(minutes=random.choice([1, 30, 600, 3000, 60 * 24 * 9]))
        rows.append((key, f"S{i:04d}", start, start + length))
    rows.append(("HOT", "S9998", T0, T0 + dt.timedelta(minutes=10)))
    rows.append(("HOT", "S9999", T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=20)))  # touches only
    df = spark.createDataFrame(rows, "k string, id string, start timestamp_ntz, end timestamp_ntz")
    want = set()
    by_key = defaultdict(list)
    for k, i, s, e in rows:
        by_key[k].append((i, s, e))
    for k, items in by_key.items():
        for a in items:
            for b in items:
                if a[0] < b[0] and a[1] < b[2] and b[1] < a[2]:
                    minutes = int((min(a[2], b[2]) - max(a[1], b[1])).total_seconds() // 60)
                    want.add((k, a[0], b[0], minutes))
    for width in (60, 360, 1440):
        got = {tuple(r) for r in overlapping_pairs(df, "k", "id", bucket_minutes=width).collect()}
        assert got == want


def test_group_medians_exact(spark):
    random.seed(11)
    rows = [("big", float(random.randrange(0, 500))) for _ in range(5001)]
    rows += [("even", v) for v in (1.0, 2.0, 10.0, 20.0)]
    rows += [("ties", 0.0)] * 30 + [("ties", 5.0)] * 3
    rows += [("one", 7.0), ("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in group_medians(df, "g", "v").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    assert got == {g: (len(vs), float(statistics.median(vs))) for g, vs in groups.items()}
    tight = {r.g: r.median for r in group_medians(df, "g", "v", accuracy=10).collect()}
    assert tight == {g: float(statistics.median(vs)) for g, vs in groups.items()}


def test_medians_leave_no_sorts_to_the_next_job(spark, capsys):
    df = spark.range(100).selectExpr("id % 3 AS g", "cast(id AS double) AS v")
    group_medians(df, "g", "v").explain()
    assert "Sort" not in capsys.readouterr().out


def test_graph_searches_match_brute_force(spark):
    edges = [("A", "B", 2), ("B", "C", 2), ("A", "C", 5), ("C", "A", 1), ("C", "D", 0), ("D", "E", 7),
             ("X", "Y", 1), ("B", "C", 1), ("E", "E", 3)]
    e = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    src = spark.createDataFrame([("c1", "A"), ("c2", "X"), ("c3", "Q")], "source string, node string")
    hops = {tuple(r) for r in fewest_hops(src, e.select("src", "dst")).collect()}
    assert hops == {("c1", "B", 1), ("c1", "C", 1), ("c1", "A", 2), ("c1", "D", 2), ("c1", "E", 3),
                    ("c2", "Y", 1)}
    cost = {tuple(r) for r in least_cost(src, e).collect()}
    assert cost == {("c1", "B", 2), ("c1", "C", 3), ("c1", "A", 4), ("c1", "D", 3), ("c1", "E", 10),
                    ("c2", "Y", 1)}
    chain = spark.createDataFrame([(f"N{i:03d}", f"N{i + 1:03d}") for i in range(60)] + [("P", "Q")],
                                  "src string, dst string")
    comp = {r.node: r.component for r in min_label_components(chain).collect()}
    assert comp == {**{f"N{i:03d}": "N000" for i in range(61)}, "P": "P", "Q": "P"}


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("Ana", None, T0, T0 + dt.timedelta(seconds=18), 1200, 3)],
        "first string, last string, a timestamp_ntz, b timestamp_ntz, n bigint, m int")
    r = df.select(full_name("first", "last").alias("name"), full_name("last", "last").alias("blank"),
                  rounded_hours("a", "b").alias("h"),
                  shortest_decimal_text(F.col("n").cast("decimal(12,2)")).alias("t1"),
                  shortest_decimal_text(F.lit(12.5).cast("decimal(12,2)")).alias("t2"),
                  guarded_ratio(F.col("n"), F.lit(0).cast("decimal(20,2)")).alias("zero"),
                  guarded_ratio(F.col("n"), F.lit(7).cast("decimal(20,2)")).alias("ratio"),
                  spanish_month_name(F.lit(9)).alias("sept"),
                  spanish_weekday_name(F.lit(dt.date(2025, 6, 4))).alias("wed")).first()
    assert r.name == "Ana " and r.blank == " "
    assert str(r.h) == "0.01"          # 0.005 hours rounds half away from zero
    assert (r.t1, r.t2) == ("1200", "12.5")
    assert str(r.zero) == "0.00" and str(r.ratio) == "171.43"
    assert r.sept == "Septiembre" and r.wed == "Miércoles"
