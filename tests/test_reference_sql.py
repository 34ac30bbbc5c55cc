"""Every query with a DuckDB reference query returns the same rows on the odd and smallest tables."""

import pytest

from compare import assert_same, data_dir, duck
from haulage.operators import current
from haulage.streaming import feed
from haulage.plans import (
    analytics, approximate, history, integrity, movements, quality,
)

CASES = [
    (integrity.run_check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    (integrity.run_check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    (integrity.run_check_required_columns, integrity.CHECK_REQUIRED_COLUMNS_SQL),
    (integrity.run_check_type_bounds, integrity.CHECK_TYPE_BOUNDS_SQL),
    (integrity.run_validate_operational_tables, integrity.VALIDATE_OPERATIONAL_TABLES_SQL),
    (quality.run_load_operational_tables, quality.LOAD_OPERATIONAL_TABLES_SQL),
    (quality.run_current_shipments, current.CURRENT_SHIPMENTS_SQL),
    (quality.run_duplicate_shipment_report, quality.DUPLICATE_SHIPMENT_REPORT_SQL),
    (quality.run_label_variants, quality.LABEL_VARIANTS_SQL),
    (quality.run_assign_surrogate_keys, quality.ASSIGN_SURROGATE_KEYS_SQL),
    (quality.run_fact_load_rejects, quality.FACT_LOAD_REJECTS_SQL),
    (quality.run_route_fanout_audit, quality.ROUTE_FANOUT_AUDIT_SQL),
    (approximate.run_approx_heavy_routes, approximate.APPROX_HEAVY_ROUTES_SQL),
    (movements.run_crew_pairings, movements.CREW_PAIRINGS_SQL),
    (movements.run_empty_moves, movements.EMPTY_MOVES_SQL),
    (movements.run_shipment_cube, movements.SHIPMENT_CUBE_SQL),
    (history.run_route_key_history, history.ROUTE_KEY_HISTORY_SQL),
    (history.run_estimate_revision_accuracy, history.ESTIMATE_REVISION_ACCURACY_SQL),
    (feed.run_stream_shipment_status, feed.STREAM_SHIPMENT_STATUS_SQL),
    (feed.run_stream_daily_departures, feed.STREAM_DAILY_DEPARTURES_SQL),
    (feed.run_stream_open_shipments, feed.STREAM_OPEN_SHIPMENTS_SQL),
] + [
    (getattr(analytics, f"run_{name}"), getattr(analytics, f"{name.upper()}_SQL"))
    for name in ("monthly_client_kpis", "on_time_rate_by_route", "vehicle_load_factor", "crew_workload",
                 "cost_per_km_by_route", "toll_variance_by_route", "fuel_efficiency_by_vehicle",
                 "region_flow_matrix", "cargo_mix_by_region", "rolling_30day_tonnage", "client_recency",
                 "vehicle_double_booking", "worker_double_booking", "vehicle_idle_days", "busiest_days",
                 "month_over_month_growth", "ytd_tonnage_by_client", "shipment_wide",
                 "monthly_cost_breakdown", "cost_outliers")
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("run,sql", CASES, ids=[f"{c[0].__module__.rsplit('.', 1)[-1]}.{c[0].__name__}" for c in CASES])
def test_matches_reference_sql(spark, tables, run, sql):
    root, con = tables
    assert_same(run(spark, root), con, sql)
