"""Each report that has a SQL statement must return the same rows as DuckDB.

Every report is checked on the small copy with NULLs, repeated rows and
repeated keys; the core chain is also checked on a larger data set.
"""

import os

import pytest

from loxlake.plans import reports
from loxlake.plans.oracle_sql import ORACLE_SQL
from tests.compare import assert_same
from tests.conftest import data_dir

CORE = ["clean_consumption", "clean_production", "clean_deliveries", "dim_hospital", "fact_consumption",
        "fact_delivery", "mart_dryout_risk", "latest_risk_snapshot", "critical_alerts", "mart_financial",
        "risk_window_summary", "consumption_outliers", "missing_days", "hospital_demand_trends",
        "telemetry_decode_errors", "stream_consumption_totals", "duplicate_keys", "orphan_rows"]
CASES = [(name, "odd") for name in sorted(ORACLE_SQL)] + [(name, "sf0.01") for name in CORE]


@pytest.mark.parametrize("name,folder", CASES)
def test_report_matches_sql(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    assert_same(getattr(reports, name)(spark, path), path, ORACLE_SQL[name])
