"""Physical plans: no Python evaluation, one exchange of the ledger's rows,
bounded broadcasts, and parsing reached through a single projection."""

import os

import pytest
from pyspark.sql import functions as F

from loxlake.operators import risk
from loxlake.plans import reports
from loxlake.plans.model import SupplyModel
from tests.conftest import data_dir
from tests.helpers import raw_feeds

STREAMS_AND_JOBS = {"ingest_bronze_feeds", "build_silver_layer", "build_gold_layer", "refresh_lakehouse",
                    "stream_production_totals", "stream_consumption_totals", "run_telemetry_streams"}
REPORTS = sorted(name for name in dir(reports) if not name.startswith("_") and callable(getattr(reports, name))
                 and getattr(reports, name).__module__ == reports.__name__ and name not in STREAMS_AND_JOBS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, folder, name):
    plan = _plan(getattr(reports, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.fixture()
def no_broadcast(spark):
    """Plans as they are when every table is too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _exchanges_above(plan: str, node: str) -> int:
    """Exchanges between the top of a plan and the first line with ``node``, along that line's own branch."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if node in line)

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-*("))

    count, level = 0, depth(lines[at])
    for line in reversed(lines[:at]):
        if line.strip() and depth(line) < level:
            level = depth(line)
            count += "Exchange" in line
    return count


def test_daily_totals_cross_the_network_once(spark, folder, no_broadcast):
    plan = _plan(reports.mart_dryout_risk(spark, folder))
    assert _exchanges_above(plan, "HashAggregate(keys=[date#") == 1
    assert "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("name", ["risk_evolution", "hospital_history"])
def test_one_ledger_in_a_plan(spark, folder, name, no_broadcast):
    assert _plan(getattr(reports, name)(spark, folder)).count("Window [sum(net_change") == 1


def test_feed_scans_read_only_needed_columns(spark, folder):
    plan = _plan(reports.distinct_plants(spark, folder))
    assert "ReadSchema: struct<date:string,plant:string,production_tons:string" not in plan
    plan = df_plan = reports.tariff_audit(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "over_delivery" not in df_plan and plan


def test_quality_summary_parses_readings_once(spark, folder):
    plan = _plan(reports.data_quality_summary(spark, folder))
    assert plan.count("consumption_feed.parquet]") == 1  # for the rejected rows; the other checks read the stored table


def test_ledger_rows_without_a_hospital_name_are_spread(spark):
    days = spark.range(4000).select(
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 100).cast("int")).alias("date"), F.lit("P").alias("plant"),
        F.concat(F.lit("C"), F.floor(F.col("id") / 100)).alias("hospital_city"), F.lit(None).cast("string").alias("hospital_name"),
        F.lit(1).cast("decimal(28,6)").alias("daily_consumption_tons"))
    empty = SupplyModel(spark, raw_feeds(spark))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ledger = risk.tank_ledger(days, empty.deliveries, empty.dim_hospital)
        sizes = ledger.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("net_change").alias("net"), F.count("estimated_storage").alias("levels"))
        tasks = sizes.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(t["n"] for t in tasks) == 4000 and sum(t["net"] for t in tasks) == -4000
    assert max(t["n"] for t in tasks) < 2000 and not any(t["levels"] for t in tasks)
