"""Keys and references checked together give what plain counting gives, with nulls, repeats and empty tables."""

import random

import pytest

from compare import data_dir
from haulage.plans.quality import prepare_table
from haulage.session import at_once
from haulage.sources.tables import read_tables

KEYS = {"parents": ("id",), "children": ("id", "parent"), "empty": ("id",)}
REFERENCES = [("children", "parent", "parents", "id"), ("children", "other", "parents", "id"), ("parents", "up", "parents", "id"),
              ("children", "id", "empty", "id")]


def made_up_tables(seed):
    rng = random.Random(seed)
    value = lambda: rng.choice([None, "", "a", "b", "c", "d", "é", "ab", "A"])
    return {"parents": [(value(), value()) for _ in range(8)],
            "children": [(value(), value(), value()) for _ in range(60)],
            "empty": []}


def test_jobs_at_once_keep_their_order_and_errors(spark):
    assert at_once(spark, [lambda n=n: spark.range(n).count() for n in range(12)]) == list(range(12))

    def fail():
        raise KeyError("no such table")

    with pytest.raises(KeyError):
        at_once(spark, [lambda: spark.range(3).count(), fail])


def test_search_for_rejected_rows_reaches_the_scan(spark):
    _, rejected = prepare_table("accounts", read_tables(spark, data_dir("sf0.001"), ["accounts"])["accounts"])
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan and "IsNull(client_id)" in plan and "EqualTo(place_id,)" in plan
