"""Properties of the ledger and daily totals on generated feeds."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loxlake.operators import risk, star
from loxlake.plans.model import SupplyModel
from tests.helpers import raw_feeds

HOSPITALS = ["Alto", "Bajo", "Centro"]

reading = st.tuples(st.integers(1, 20), st.sampled_from(HOSPITALS + ["Nadie"]), st.sampled_from(["P1", "P2"]),
                    st.integers(0, 5000))
delivery = st.tuples(st.integers(1, 20), st.sampled_from(HOSPITALS), st.integers(1, 300))


def _feeds(spark, readings, deliveries):
    hospitals = [("Madrid", h, str(5 + i * 5), f"{10 + i}%", "2500") for i, h in enumerate(HOSPITALS)]
    consumption = [(f"{d:02d}/03/2024", p, "Madrid", h, f"{tons // 1000},{tons % 1000:03d}")
                   for d, h, p, tons in readings]
    drops = [(f"{d:02d}/03/2024 09:00", "T", "Madrid", h, f"{t // 10},{t % 10}", "1", "1", "2", None)
             for d, h, t in deliveries]
    return raw_feeds(spark, hospitals=hospitals, consumption=consumption, deliveries=drops)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(reading, min_size=1, max_size=40), deliveries=st.lists(delivery, max_size=10))
def test_ledger_properties(spark, readings, deliveries):
    m = SupplyModel(spark, _feeds(spark, readings, deliveries))
    rows = m.risk.collect()
    for r in rows:
        if r["fill_pct"] is not None:
            assert 0.0 <= r["fill_pct"] <= 1.0
            assert 0.0 <= r["estimated_storage"] <= r["storage_capacity"]
        assert r["risk_level"] in ("CRITICAL", "HIGH", "MEDIUM", "LOW")
    counts = risk.risk_tier_counts(m.snapshot).collect()[0]
    assert counts["critical"] + counts["high"] + counts["medium"] + counts["low"] == counts["total_hospitals"]
    assert counts["total_hospitals"] == len({r["hospital_name"] for r in rows})
    total_in = sum(Decimal(t) / 1000 for _, _, _, t in readings)
    daily = star.daily_consumption(m.consumption).agg(F.sum("daily_consumption_tons")).collect()[0][0]
    assert daily == total_in


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=st.lists(reading, min_size=1, max_size=40), deliveries=st.lists(delivery, max_size=10),
       parts=st.integers(1, 7))
def test_results_ignore_partitioning(spark, readings, deliveries, parts):
    feeds = _feeds(spark, readings, deliveries)
    spread = {name: df.repartition(parts) for name, df in feeds.items()}
    a = sorted(tuple(r) for r in SupplyModel(spark, feeds).risk.collect())
    b = sorted(tuple(r) for r in SupplyModel(spark, spread).risk.collect())
    assert a == b
