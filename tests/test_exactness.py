"""Comparisons at the edge of a threshold, and stored tables with odd values."""

from decimal import Decimal

from pyspark.sql import functions as F

from loxlake.operators.audit import consumption_outliers
from loxlake.operators.finance import tariff_audit
from loxlake.operators.maintenance import plant_outage_impact
from loxlake.operators.risk import refill_triggers, tier
from loxlake.plans import jobs
from loxlake.sources.tables import read_back, write_table
from tests.helpers import raw_feeds


def test_tier_keeps_the_seventh_decimal(spark):
    row = spark.createDataFrame([(Decimal("2.532274"), Decimal("10.121"), Decimal("0.1251"))],
                                "s decimal(38,6), c decimal(18,6), t decimal(18,6)")
    assert row.select(tier(F.col("s"), F.col("c"), F.col("t"))).first()[0] == "HIGH"


def test_reading_equal_to_the_outlier_bound_is_no_outlier(spark):
    rows = [(None, "c", "h", "p", Decimal(x)) for x in ("0.05", "0.05", "0.05", "0.01", "0.009999")]
    readings = spark.createDataFrame(rows, "date date, hospital_city string, hospital_name string, plant string, consumption_tons decimal(18,6)")
    assert [r.consumption_tons for r in consumption_outliers(readings).collect()] == [0.009999]


def test_stored_partitions_keep_values_and_types(spark, scratch):
    table = spark.createDataFrame([("007", 1), ("", 2), (None, 3), ("a/b", 4)], "plant string, n int")
    write_table(table, f"{scratch}/t", ["plant"])
    assert sorted(map(tuple, read_back(spark, f"{scratch}/t", table).collect()), key=str) == sorted(map(tuple, table.collect()), key=str)


def test_refresh_accepts_empty_feeds(spark, scratch):
    counts = {r.row_count for r in jobs.refresh_lakehouse(spark, raw_feeds(spark), scratch).collect()}
    assert counts == {0}


def test_refill_threshold_keeps_the_seventh_decimal(spark):
    row = (None, "c", "h", "p", Decimal("1.266888"), Decimal("10.1270000"), Decimal("0.1251"), "HIGH")  # threshold 1.2668877
    ledger = spark.createDataFrame([row], "date date, hospital_city string, hospital_name string, plant string, "
                                   "estimated_storage decimal(38,6), storage_capacity decimal(18,6), min_refill_pct decimal(18,6), risk_level string")
    assert refill_triggers(ledger).collect() == []


def test_tariff_keeps_nine_decimals(spark):
    truck = ("t", "p", Decimal("12.345678"), Decimal("1"), Decimal("0.441232"), Decimal("5447.3"), Decimal("5448.3"))
    trucks = spark.createDataFrame([truck], "truck string, plant string, max_capacity_tons decimal(18,6), flat_delivery_fare decimal(18,6), "
                                   "variable_rate decimal(18,6), variable_cost_at_max decimal(18,6), total_cost_at_max decimal(18,6)")
    exact = Decimal("12.345678") * 1000 * Decimal("0.441232")
    row = tariff_audit(trucks).first()
    assert row.expected_variable == float(exact) and row.variable_diff == float(Decimal("5447.3") - exact)


def test_equal_thirds_cover_each_other(spark):
    status = spark.createDataFrame([("A", "Z", None), ("B", "Z", None)], "plant string, zone string, next_due date")
    production = spark.createDataFrame([("B", Decimal(x)) for x in (3, 3, 4)], "plant string, production_tons decimal(18,6)")
    days = spark.sql("SELECT 'A' AS plant, date_add(DATE '2024-01-01', CAST(id AS INT)) AS date, CAST(IF(id = 0, 10, 0) AS DECIMAL(18,6)) AS consumption_tons FROM range(3)")
    covered = {r.plant: r.covered for r in plant_outage_impact(status, production, days).collect()}
    assert covered == {"A": True, "B": False}
