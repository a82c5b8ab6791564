"""The tank ledger on a hand-worked week (capacity 10, threshold 12%)."""

import datetime as dt

import pytest

from loxlake.plans.model import SupplyModel
from tests.helpers import raw_feeds

HOSPITAL = [("Madrid", "Doce de Octubre", "10", "12%", "2500,00")]
# Day: (consumed, refilled); day 6 has a delivery but no consumption.
WEEK = {1: ("1", "3"), 2: ("7", None), 3: ("2,6", None), 4: ("1,2", None), 5: ("3,2", None),
        6: (None, "5"), 7: ("0", "3")}
EXPECTED = {  # day: (storage, tier, days to dry-out)
    1: (10.0, "LOW", 10.0), 2: (5.0, "LOW", 5 / 7), 3: (2.4, "MEDIUM", 2.4 / 2.6),
    4: (1.2, "HIGH", 1.0), 5: (0.0, "CRITICAL", 0.0), 7: (1.0, "CRITICAL", 999.0)}


@pytest.fixture(scope="module")
def model(spark):
    consumption, deliveries = [], []
    for day, (used, refill) in WEEK.items():
        date = f"0{day}/01/2024"
        if used is not None:
            consumption.append((date, "Madrid", "madrid", "DOCE DE OCTUBRE ", used))
        if refill is not None:
            deliveries.append((f"{date} 10:00", "Chulapo", "Madrid", "Doce de Octubre", refill,
                               "1", "1", "2", None))
    feeds = raw_feeds(spark, hospitals=HOSPITAL, consumption=consumption, deliveries=deliveries)
    return SupplyModel(spark, feeds)


def test_ledger_matches_hand_worked_week(model):
    rows = {r["date"].day: r for r in model.risk.collect()}
    assert sorted(rows) == sorted(EXPECTED)
    for day, (storage, tier, days) in EXPECTED.items():
        assert rows[day]["estimated_storage"] == pytest.approx(storage)
        assert rows[day]["risk_level"] == tier
        assert rows[day]["days_to_dryout"] == pytest.approx(days)
        assert rows[day]["fill_pct"] == pytest.approx(storage / 10)
    assert rows[1]["daily_refill_tons"] == 3.0 and rows[2]["daily_refill_tons"] == 0.0


def test_refill_trigger_fires_at_threshold(model):
    from loxlake.operators.risk import refill_triggers
    days = sorted(r["date"].day for r in refill_triggers(model.ledger).collect())
    assert days == [4, 5, 7]


def test_snapshot_and_alert(model):
    from loxlake.operators.risk import critical_alerts
    snap = model.snapshot.collect()
    assert len(snap) == 1 and snap[0]["date"] == dt.date(2024, 1, 7)
    alert = critical_alerts(model.snapshot).collect()[0]
    assert alert["fill_percent"] == 10.0 and alert["days_to_dryout"] == 999.0
    assert alert["action"] == "Dispatch truck to Doce De Octubre immediately"


def test_refill_credited_once_per_day(spark):
    # Two plants supply one hospital on one day: the refill lands on one row only.
    consumption = [("01/01/2024", "Norte", "Madrid", "H", "1"), ("01/01/2024", "Sur", "Madrid", "H", "1")]
    deliveries = [("01/01/2024 08:00", "T", "Madrid", "H", "4", "1", "1", "2", None)]
    feeds = raw_feeds(spark, hospitals=[("Madrid", "H", "10", "10%", "1")],
                      consumption=consumption, deliveries=deliveries)
    rows = sorted(SupplyModel(spark, feeds).risk.collect(), key=lambda r: r["plant"])
    assert [r["daily_refill_tons"] for r in rows] == [4.0, 0.0]
    assert [r["estimated_storage"] for r in rows] == [10.0, 10.0]


def test_unknown_hospital_has_no_level(spark):
    feeds = raw_feeds(spark, consumption=[("01/01/2024", "P", "C", "Nowhere", "1")])
    row = SupplyModel(spark, feeds).risk.collect()[0]
    assert row["estimated_storage"] is None and row["fill_pct"] is None
    assert row["risk_level"] == "LOW" and row["days_to_dryout"] is None


def test_refill_only_days_are_opt_in(spark):
    from loxlake.operators import risk
    consumption = [("01/01/2024", "P", "Madrid", "H", "6"), ("03/01/2024", "P", "Madrid", "H", "1")]
    deliveries = [("02/01/2024 08:00", "T", "Madrid", "H", "5", "1", "1", "2", None)]
    m = SupplyModel(spark, raw_feeds(spark, hospitals=[("Madrid", "H", "10", "10%", "1")],
                                     consumption=consumption, deliveries=deliveries))
    kept = {r["date"].day: r["estimated_storage"] for r in m.risk.collect()}
    assert kept == {1: 4.0, 3: 3.0}
    full = risk.to_mart(risk.tank_ledger(m.fact_consumption, m.deliveries, m.dim_hospital,
                                         include_refill_only_days=True))
    got = {r["date"].day: (r["estimated_storage"], r["daily_refill_tons"]) for r in full.collect()}
    assert got == {1: (4.0, 0.0), 2: (9.0, 5.0), 3: (8.0, 0.0)}


def test_tier_parameters(spark):
    from loxlake.operators import risk
    m = SupplyModel(spark, raw_feeds(spark, hospitals=[("Madrid", "H", "10", "10%", "1")],
                                     consumption=[("01/01/2024", "P", "Madrid", "H", "8,5")]))
    assert m.risk.collect()[0]["risk_level"] == "HIGH"
    strict = risk.tank_ledger(m.fact_consumption, m.deliveries, m.dim_hospital, high_factor=1)
    assert strict.collect()[0]["risk_level"] == "MEDIUM"


def test_hospitals_that_share_a_name_keep_a_ledger_each(spark, scratch):
    # One name, two cities: a tank of 10 t and one of 100 t use 1 t a day, and the name gets 0.5 t on day 2.
    from loxlake.operators import fleet, risk
    from loxlake.plans import jobs
    days = [(f"0{day}/01/2024", "P", "A", "H", "1") for day in (1, 2)]
    feeds = raw_feeds(spark, hospitals=[("A", "H", "10", "90%", "1"), ("B", "H", "100", "99%", "1")], consumption=days,
                      deliveries=[("02/01/2024 08:00", "T", "A", "H", "0,5", "1", "1", "2", None)])
    m = SupplyModel(spark, feeds)
    expected = [(1, 9.0), (1, 99.0), (2, 8.5), (2, 98.5)]
    assert sorted((r["date"].day, r["estimated_storage"]) for r in m.risk.collect()) == expected
    from_facts = risk.mart_dryout_risk(m.fact_consumption, m.deliveries, m.dim_hospital)
    assert sorted((r["date"].day, r["estimated_storage"]) for r in from_facts.collect()) == expected
    latest = m.snapshot.collect()
    plan = fleet.refill_dispatch_plan(risk.latest_snapshot(m.ledger), m.dim_truck).collect()
    assert [r["estimated_storage"] for r in latest] == [8.5] and [r["refill_tons"] for r in plan] == [1.5]
    jobs.refresh_lakehouse(spark, feeds, scratch)
    stored = spark.read.parquet(f"{scratch}/gold/mart_dryout_risk")
    assert sorted((r["date"].day, r["estimated_storage"]) for r in stored.collect()) == expected


def test_history_of_a_named_hospital(model, spark):
    from loxlake.operators.risk import hospital_history
    default, named = (hospital_history(model.risk, model.deliveries, x).collect() for x in (None, "Doce De Octubre"))
    assert default == named
    assert [(r["date"].day, r["refill_tons"]) for r in named] == [(1, 3.0), (2, None), (3, None), (4, None), (5, None), (6, 5.0), (7, 3.0)]
    assert hospital_history(model.risk, model.deliveries, "Nobody").collect() == []
