"""Plan shape: reports run in the JVM, never as a cartesian product, scans read only needed columns,
and the current-record reduction drops superseded rows before its shuffle."""

import re

import pytest

from compare import data_dir
from haulage.operators.current import current_records
from haulage.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> dict[str, set[str]]:
    """Columns read by each Parquet scan in a plan, by table file name."""
    out = {}
    for cols, path in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*?Location: [^\[\n]*\[([^\]\n]*)\]", plan):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        out.setdefault(name, set()).update(c.split("#")[0] for c in cols.split(","))
    return out


def test_current_records_limits_each_id_before_the_shuffle(spark):
    shipments = read_tables(spark, data_dir("sf0.001"), ["shipments"])["shipments"]
    plan = _plan(current_records(shipments))
    # The tree lists a node's inputs after it, so a limit below the exchange runs map-side.
    exchange = re.search(r"Exchange hashpartitioning\(shipment_id#\d+", plan)
    assert exchange is not None
    assert "WindowGroupLimit" in plan[exchange.end():]
