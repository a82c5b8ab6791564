"""Monthly profit and loss on a hand-worked plant."""

import pytest

from loxlake.operators import finance
from loxlake.plans.model import SupplyModel
from tests.helpers import raw_feeds


@pytest.fixture(scope="module")
def mart(spark):
    plants = [("Madrid", "4", "60", "80%", "99%", "125", "25", "1.000")]
    trucks = [("Chulapo", "Madrid", "44", "5000", "50,00%", "22000", "27000")]
    production = [("15/01/2024 10:00", "Madrid", "10", "5", None),
                  ("15/02/2024 10:00", "Madrid", "20", "5", None),
                  ("15/03/2024 10:00", "Madrid", "4", "5", None)]
    deliveries = [("20/01/2024 10:00", "Chulapo", "A", "H", "1", "0", "0", "5000", None),
                  ("20/02/2024 10:00", "Chulapo", "A", "H", "1", "0", "0", "20000", None),
                  ("20/04/2024 10:00", "Chulapo", "A", "H", "1", "0", "0", "700", None),
                  ("20/02/2024 10:00", "Unknown", "A", "H", "1", "0", "0", "900", None)]
    m = SupplyModel(spark, raw_feeds(spark, plants=plants, trucks=trucks, production=production,
                                     deliveries=deliveries))
    return finance.mart_financial(m.fact_production, m.fact_delivery, m.dim_plant, m.dim_truck)


def test_monthly_rows(mart):
    rows = {r["year_month"]: r for r in mart.collect()}
    assert sorted(rows) == ["2024-01", "2024-02", "2024-03"]
    assert rows["2024-01"]["total_cost"] == 2500 and rows["2024-01"]["margin_pct"] == 0.5
    assert rows["2024-02"]["gross_margin"] == 16000 and rows["2024-02"]["margin_pct"] == 0.8
    assert rows["2024-03"]["total_revenue"] == 0 and rows["2024-03"]["margin_pct"] is None
    assert rows["2024-01"]["avg_utilisation"] == 2.5


def test_ratio_of_sums_and_mean_of_ratios(mart):
    by_plant = finance.financial_by_plant(mart).collect()[0]
    assert by_plant["margin_percent"] == pytest.approx(67.6)
    recent = finance.recent_financial_by_plant(mart, 3).collect()[0]
    assert recent["avg_margin_pct"] == pytest.approx(0.65)
    totals = finance.financial_totals(mart).collect()[0]
    assert totals["margin_percent"] == pytest.approx(67.6)


def test_zero_revenue_margin_option(spark, mart):
    assert finance.recent_months(mart, 1).collect()[0]["year_month"] == "2024-03"


def test_tariff_example(spark):
    trucks = [("A", "P", "44", "5000", "50%", "22000", "27000"), ("B", "P", "22", "5000", "50%", "11000", "16100")]
    m = SupplyModel(spark, raw_feeds(spark, trucks=trucks))
    rows = {r["truck"]: r for r in finance.tariff_audit(m.dim_truck).collect()}
    assert rows["A"]["expected_variable"] == 22000 and rows["A"]["total_diff"] == 0
    assert rows["B"]["expected_total"] == 16000 and rows["B"]["total_diff"] == 100
