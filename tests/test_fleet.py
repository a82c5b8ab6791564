"""Hand-worked cases of truck use, dispatch plans, demand surges and plant outages."""

import datetime as dt
from decimal import Decimal

import pytest

from loxlake.operators import fleet, maintenance
from loxlake.plans.model import SupplyModel
from loxlake.schemas import MAINTENANCE_CALENDAR
from tests.helpers import raw_feeds

TRUCKS = [("Big", "Madrid", "44", "5000", "50%", "22000", "27000"), ("Also Big", "Madrid", "44", "5000", "50%", "22000", "27000"),
          ("Small", "Madrid", "22", "4000", "50%", "11000", "15000"), ("Broken", "Madrid", "0", "1", "1%", "1", "1")]


def test_truck_utilisation(spark):
    drops = [(f"{day}/01/2024 10:00", truck, "A", "H", tons, "0", "0", "0", None)
             for day, truck, tons in ((10, "Big", "22"), (11, "Big", "11"), (12, "Unknown", "5"), (13, None, "1"))]
    m = SupplyModel(spark, raw_feeds(spark, trucks=TRUCKS, deliveries=drops))
    got = {r.truck: (r.trips, r.delivered_tons, r.utilisation) for r in fleet.truck_utilisation(m.deliveries, m.dim_truck).collect()}
    assert got == {"Big": (2, 33.0, 0.375), "Unknown": (1, 5.0, None), None: (1, 1.0, None)}


def test_dispatch_plan(spark):
    dim = SupplyModel(spark, raw_feeds(spark, trucks=TRUCKS)).dim_truck
    rows = [("H1", "A", "CRITICAL", "Madrid", Decimal(60), Decimal(0)), ("H2", "A", "HIGH", "Madrid", Decimal(22), Decimal(0)),
            ("H3", "A", "HIGH", None, Decimal(9), Decimal(1)), ("H4", "A", "LOW", "Madrid", Decimal(9), Decimal(8))]
    latest = spark.createDataFrame(rows, "hospital_name string, hospital_city string, risk_level string, plant string, "
                                         "storage_capacity decimal(18,6), estimated_storage decimal(38,6)")
    got = {r.hospital_name: (r.refill_tons, r.truck, r.trips, r.delivery_cost) for r in fleet.refill_dispatch_plan(latest, dim).collect()}
    assert got == {"H1": (60.0, "Also Big", 2, 40000.0), "H2": (22.0, "Small", 1, 15000.0), "H3": (8.0, None, None, None)}


def test_outage_impact(spark):
    calendar = spark.createDataFrame([(p, dt.date(2024, 1, 1), 5, 1, z) for p, z in (("P", "Z"), ("Q", "Z"), ("R", None), ("S", None))],
                                     MAINTENANCE_CALENDAR)
    production = [("01/01/2024 10:00", "P", "4", "1", None), ("02/01/2024 10:00", "P", "6", "1", None), ("01/01/2024 10:00", "Q", "2", "1", None)]
    used = [("01/01/2024", "P", "A", "H", "4"), ("02/01/2024", "Q", "A", "H", "4"), ("02/01/2024", "R", "A", "H", "1")]
    m = SupplyModel(spark, raw_feeds(spark, production=production, consumption=used))
    status = maintenance.maintenance_status(calendar)
    got = {r.plant: (r.zone_demand, r.remaining_output, r.headroom_percent, r.covered)
           for r in maintenance.plant_outage_impact(status, m.production, m.consumption).collect()}
    assert got["P"] == (4.0, 2.0, pytest.approx(-50), False) and got["Q"] == (4.0, 5.0, pytest.approx(25), True)
    assert got["R"] == (0.5, 0.0, pytest.approx(-100), False) and got["S"] == (0.0, 0.0, None, True)
