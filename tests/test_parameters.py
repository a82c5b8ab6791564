"""Reports take their dates, spans and filters from Python and from the command line."""

import argparse
import os

import pytest

from loxlake.__main__ import _parameters
from loxlake.plans import reports
from tests.conftest import data_dir


def test_settings_take_the_types_of_the_defaults():
    parser = argparse.ArgumentParser()
    assert _parameters(parser, reports.lowest_fill_hospitals, ["as_of=2024-06-30", "k=20"]) == {"as_of": "2024-06-30", "k": 20}
    assert _parameters(parser, reports.filter_snapshot, ["city=San=X"]) == {"city": "San=X"}
    assert _parameters(parser, reports.demand_forecast, ["band=0.2"]) == {"band": 0.2}
    for wrong in ("months=3", "k", "k=many", "spark=1"):
        with pytest.raises(SystemExit):
            _parameters(parser, reports.lowest_fill_hospitals, [wrong])


def test_reports_follow_their_parameters(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    assert reports.most_critical_hospitals(spark, folder, k=2).count() <= 2
    assert reports.recent_months(spark, folder, months=1).select("year_month").distinct().count() == 1
    early = {r.status for r in reports.maintenance_status(spark, folder, as_of="2000-01-01").collect()}
    late = {r.status for r in reports.maintenance_status(spark, folder, as_of="2090-01-01").collect()}
    assert early == {"OK"} and late == {"OVERDUE"}
    level = "LOW"
    assert {r.risk_level for r in reports.filter_snapshot(spark, folder, level=level).collect()} == {level}
