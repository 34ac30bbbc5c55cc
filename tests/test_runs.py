"""Fact rows held as runs: the same rows, reports and checks as single rows, and no more of them than shipments have routes."""
from haulage.operators.runs import LENGTH, repeated_keys


def test_overlapping_runs_repeat_keys(spark):
    block = 1 << 16
    runs = [(1, 5), (5, 1), (6, 2), (block - 2, 5), (block, 1), (block, 1), (None, 3), (3 * block, 2)]
    held = [k + i for k, n in runs if k for i in range(n)]
    expected = sum(held.count(k) > 1 for k in held) + 3
    found = repeated_keys(spark.createDataFrame(runs, f"shipment_key bigint, {LENGTH} bigint"), "shipment_key")
    assert found.first().violations == expected
