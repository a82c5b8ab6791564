"""Entry points that run one report over the feeds stored in a folder.

Every function takes ``(spark, folder)``: the folder holds the six raw feeds
as ``<feed>.parquet`` plus ``maintenance_calendar.parquet`` and
``sensor_messages.parquet``, or is a lakehouse written by the refresh job
(``bronze/``, ``silver/``, ``gold/``), whose stored tables are then read. Each builds the lazy Silver/Gold model and
returns the report as a lazy DataFrame, except the jobs, which write tables
below ``spark.checkpoint.dir`` and return their load audit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.operators import (
    audit, cleanse, finance, fleet, forecast, maintenance, production, risk, star, tanks,
)
from loxlake.plans import jobs
from loxlake.plans.model import StoredModel, SupplyModel
from loxlake.session import fresh_folder, use_job_settings
from loxlake.sources.feeds import read_feeds
from loxlake.sources.telemetry import read_messages
from loxlake.streaming import telemetry

AS_OF_FACTS = "2024-12-31"
AS_OF_MAINTENANCE = "2026-06-05"


def _model(spark: SparkSession, folder: str) -> SupplyModel:
    """Model over raw feeds, or over stored tables when ``folder`` is a refreshed lakehouse."""
    base = folder.rstrip("/")
    if all(os.path.isdir(f"{base}/{layer}") for layer in ("bronze", "silver", "gold")):
        use_job_settings(spark)
        return StoredModel(spark, base, calendar_path=f"{base}/maintenance_calendar.parquet",
                           messages_path=f"{base}/sensor_messages.parquet")
    return SupplyModel.from_folder(spark, folder)


# Silver
def clean_production(spark, folder):
    return _model(spark, folder).production


def clean_plants(spark, folder):
    return _model(spark, folder).plants


def clean_deliveries(spark, folder):
    return _model(spark, folder).deliveries


def clean_hospitals(spark, folder):
    return _model(spark, folder).hospitals


def clean_consumption(spark, folder):
    return _model(spark, folder).consumption


def clean_trucks(spark, folder):
    return _model(spark, folder).trucks


def rejected_feed_rows(spark, folder):
    m = _model(spark, folder)
    return cleanse.rejected_feed_rows(m.raw["production"], m.raw["deliveries"], m.raw["consumption"])


# Gold star schema
def dim_date(spark, folder):
    return _model(spark, folder).dim_date


def dim_plant(spark, folder):
    return _model(spark, folder).dim_plant


def dim_hospital(spark, folder):
    return _model(spark, folder).dim_hospital


def dim_truck(spark, folder):
    return _model(spark, folder).dim_truck


def fact_production(spark, folder):
    return _model(spark, folder).fact_production


def fact_delivery(spark, folder):
    return _model(spark, folder).fact_delivery


def fact_consumption(spark, folder):
    return _model(spark, folder).fact_consumption


def mart_dryout_risk(spark, folder):
    return _model(spark, folder).risk


def mart_financial(spark, folder):
    m = _model(spark, folder)
    return finance.mart_financial(m.fact_production, m.fact_delivery, m.dim_plant, m.dim_truck)


# Risk
def latest_risk_snapshot(spark, folder):
    return _model(spark, folder).snapshot


def filter_snapshot(spark, folder, city=None, level=None):
    return risk.filter_snapshot(_model(spark, folder).snapshot, city, level)


def risk_tier_counts(spark, folder):
    return risk.risk_tier_counts(_model(spark, folder).snapshot)


def risk_headline(spark, folder):
    return risk.risk_headline(_model(spark, folder).risk)


def risk_window_summary(spark, folder, as_of=AS_OF_FACTS, days=3):
    return risk.risk_window_summary(_model(spark, folder).risk, as_of, days)


def lowest_fill_hospitals(spark, folder, as_of=AS_OF_FACTS, days=3, k=10):
    return risk.lowest_fill(risk.risk_window_summary(_model(spark, folder).risk, as_of, days), k)


def active_alerts(spark, folder):
    return risk.active_alerts(_model(spark, folder).snapshot)


def critical_alerts(spark, folder):
    return risk.critical_alerts(_model(spark, folder).snapshot)


def most_critical_hospitals(spark, folder, k=5):
    return risk.most_critical(_model(spark, folder).risk, k)


def risk_evolution(spark, folder, k=5):
    return risk.risk_evolution(_model(spark, folder).risk, k)


def hospital_history(spark, folder, hospital=None):
    m = _model(spark, folder)
    return risk.hospital_history(m.risk, m.deliveries, hospital)


def refill_triggers(spark, folder):
    return risk.refill_triggers(_model(spark, folder).ledger)


def physical_tank_levels(spark, folder):
    m = _model(spark, folder)
    return tanks.physical_tank_levels(m.consumption, m.deliveries, m.dim_hospital)


def critical_episodes(spark, folder):
    return tanks.critical_episodes(_model(spark, folder).risk)


def refill_lead_times(spark, folder):
    m = _model(spark, folder)
    return risk.refill_lead_times(m.ledger, m.deliveries)


def overloaded_deliveries(spark, folder):
    m = _model(spark, folder)
    return audit.overloaded_deliveries(m.deliveries, m.dim_truck)


def refill_dispatch_plan(spark, folder):
    m = _model(spark, folder)
    return fleet.refill_dispatch_plan(risk.latest_snapshot(m.ledger), m.dim_truck)


def truck_utilisation(spark, folder):
    m = _model(spark, folder)
    return fleet.truck_utilisation(m.deliveries, m.dim_truck)


def refill_actions(spark, folder):
    return risk.refill_actions(_model(spark, folder).snapshot)


def distinct_cities(spark, folder):
    return star.distinct_values(_model(spark, folder).consumption, "hospital_city")


def distinct_plants(spark, folder):
    return star.distinct_values(_model(spark, folder).fact_production, "plant")


# Production
def production_summary(spark, folder, as_of=AS_OF_FACTS, days=30):
    return production.production_summary(_model(spark, folder).fact_production, as_of, days)


def plant_status(spark, folder, days=30):
    return production.plant_status(_model(spark, folder).fact_production, days)


def plant_kpis(spark, folder, days=30):
    return production.plant_kpis(_model(spark, folder).fact_production, days)


def monthly_output(spark, folder):
    return production.monthly_output(_model(spark, folder).fact_production)


def plant_utilisation(spark, folder):
    return production.plant_utilisation(_model(spark, folder).fact_production)


def plant_history(spark, folder, plant=None):
    return production.plant_history(_model(spark, folder).fact_production, plant)


def effective_capacity(spark, folder):
    return production.effective_capacity(_model(spark, folder).dim_plant)


def storage_balance(spark, folder):
    return production.storage_balance(_model(spark, folder).production)


def plant_dispatches(spark, folder):
    return production.plant_dispatches(_model(spark, folder).production)


def capacity_violations(spark, folder):
    m = _model(spark, folder)
    return production.capacity_violations(m.production, m.dim_plant)


def plant_efficiency(spark, folder):
    m = _model(spark, folder)
    return production.plant_efficiency(m.fact_production, m.dim_plant)


def oxygen_balance(spark, folder):
    m = _model(spark, folder)
    return production.oxygen_balance(m.production, m.deliveries, m.dim_truck, m.consumption)


# Finance
def _financial(m: SupplyModel) -> DataFrame:
    return finance.mart_financial(m.fact_production, m.fact_delivery, m.dim_plant, m.dim_truck)


def financial_totals(spark, folder):
    return finance.financial_totals(_financial(_model(spark, folder)))


def financial_by_month(spark, folder):
    return finance.financial_by_month(_financial(_model(spark, folder)))


def financial_by_plant(spark, folder):
    return finance.financial_by_plant(_financial(_model(spark, folder)))


def recent_months(spark, folder, months=3):
    return finance.recent_months(_financial(_model(spark, folder)), months)


def recent_financial_by_month(spark, folder, months=3):
    return finance.recent_financial_by_month(_financial(_model(spark, folder)), months)


def recent_financial_by_plant(spark, folder, months=3):
    return finance.recent_financial_by_plant(_financial(_model(spark, folder)), months)


def tariff_audit(spark, folder):
    return finance.tariff_audit(_model(spark, folder).dim_truck)


def invoice_audit(spark, folder):
    m = _model(spark, folder)
    return finance.invoice_audit(m.deliveries, m.dim_hospital, m.dim_truck)


def delivery_margin(spark, folder):
    m = _model(spark, folder)
    return finance.delivery_margin(m.deliveries, m.dim_truck, m.dim_plant)


def delivery_margin_by_plant(spark, folder):
    m = _model(spark, folder)
    return finance.delivery_margin_by_plant(m.deliveries, m.dim_truck, m.dim_plant)


# Maintenance
def maintenance_status(spark, folder, as_of=AS_OF_MAINTENANCE, soon_days=90):
    return maintenance.maintenance_status(_model(spark, folder).calendar, as_of, soon_days)


def maintenance_timeline(spark, folder):
    status = maintenance.maintenance_status(_model(spark, folder).calendar, AS_OF_MAINTENANCE, 90)
    return maintenance.maintenance_timeline(status)


def maintenance_counts(spark, folder, as_of=AS_OF_MAINTENANCE, soon_days=90):
    status = maintenance.maintenance_status(_model(spark, folder).calendar, as_of, soon_days)
    return maintenance.maintenance_counts(status)


def maintenance_conflicts(spark, folder, gap_days=60):
    calendar = _model(spark, folder).calendar
    status = maintenance.maintenance_status(calendar, AS_OF_MAINTENANCE, 90)
    return maintenance.maintenance_conflicts(maintenance.maintenance_timeline(status), calendar, gap_days)


def shutdown_plan(spark, folder, as_of=AS_OF_MAINTENANCE, gap_days=60):
    return maintenance.shutdown_plan(maintenance.maintenance_status(_model(spark, folder).calendar, as_of, 90), as_of, gap_days)


def plant_outage_impact(spark, folder, as_of=AS_OF_MAINTENANCE):
    m = _model(spark, folder)
    return maintenance.plant_outage_impact(maintenance.maintenance_status(m.calendar, as_of, 90), m.production, m.consumption)


# Forecast
def demand_surges(spark, folder, factor=1.5, days=28):
    return forecast.demand_surges(_model(spark, folder).consumption, factor, days)


def demand_level_shifts(spark, folder, min_dates=28):
    return tanks.demand_level_shifts(_model(spark, folder).consumption, min_dates)


def daily_demand(spark, folder):
    return forecast.daily_demand(_model(spark, folder).demand)


def demand_trend(spark, folder):
    return forecast.demand_trend(forecast.daily_demand(_model(spark, folder).demand))


def demand_forecast(spark, folder, horizon=548, band=0.1):
    demand = forecast.daily_demand(_model(spark, folder).demand)
    return forecast.demand_forecast(demand, horizon, band)


def _growth(m: SupplyModel) -> DataFrame:
    demand = forecast.daily_demand(m.demand)
    return forecast.demand_growth(demand, forecast.demand_forecast(demand, 548, 0.1), 30)


def demand_growth(spark, folder):
    return _growth(_model(spark, folder))


def capacity_scenarios(spark, folder):
    m = _model(spark, folder)
    return forecast.capacity_scenarios(m.fact_production, _growth(m))


def hospital_demand_trends(spark, folder):
    return forecast.hospital_demand_trends(_model(spark, folder).demand)


def hospital_demand_growth(spark, folder):
    return forecast.hospital_demand_growth(_model(spark, folder).demand, 548, 30)


# Audits
def duplicate_keys(spark, folder):
    return audit.duplicate_keys_all(_model(spark, folder).silver)


def _orphans(m: SupplyModel) -> DataFrame:
    return audit.orphan_rows_all(m.consumption, m.deliveries, m.production, m.trucks,
                                 m.dim_hospital, m.dim_plant, m.dim_truck)


def orphan_rows(spark, folder):
    return _orphans(_model(spark, folder))


def missing_days(spark, folder):
    return audit.missing_days(_model(spark, folder).fact_consumption)


def consumption_outliers(spark, folder):
    return audit.consumption_outliers(_model(spark, folder).consumption, 0.2)


def consumption_outliers_approx(spark, folder):
    return audit.consumption_outliers_approx(_model(spark, folder).consumption, 0.2)


def telemetry_reconciliation(spark, folder):
    m = _model(spark, folder)
    return telemetry.telemetry_reconciliation(m.messages(), m.consumption)


def telemetry_decode_errors(spark, folder):
    return telemetry.decode_errors(_model(spark, folder).messages())


def _mismatch(c: str):
    return F.col(c).isNotNull() & (F.col(c) != 0)


def data_quality_summary(spark, folder):
    m = _model(spark, folder).keep_silver(fresh_folder(spark, "quality"))
    tariffs = finance.tariff_audit(m.dim_truck)
    return audit.data_quality_summary({
        "rejected_rows": (cleanse.rejected_feed_rows(m.raw["production"], m.raw["deliveries"],
                                                     m.raw["consumption"]), "rejected_rows"),
        "duplicate_keys": audit.duplicate_keys_all(m.silver),
        "orphan_rows": (_orphans(m), "rows"),
        "missing_days": audit.missing_days(m.fact_consumption),
        "consumption_outliers": audit.consumption_outliers(m.consumption, 0.2),
        "capacity_violations": production.capacity_violations(m.production, m.dim_plant),
        "invoice_mismatches": finance.invoice_audit(m.deliveries, m.dim_hospital, m.dim_truck),
        "tariff_mismatches": tariffs.filter(_mismatch("variable_diff") | _mismatch("total_diff")),
        "telemetry_decode_errors": telemetry.decode_errors(m.messages()),
    })


# Jobs that write tables below the shared checkpoint folder
def ingest_bronze_feeds(spark, folder):
    use_job_settings(spark)
    return jobs.ingest_bronze_feeds(spark, read_feeds(spark, folder),
                                    fresh_folder(spark, "bronze"))


def build_silver_layer(spark, folder):
    use_job_settings(spark)
    return jobs.build_silver_layer(spark, read_feeds(spark, folder), fresh_folder(spark, "silver"))


def quarantined_rows(spark, folder):
    use_job_settings(spark)
    return jobs.trace_rejected_rows(spark, read_feeds(spark, folder), fresh_folder(spark, "quarantine"))


def build_gold_layer(spark, folder):
    silver = _model(spark, folder).silver
    return jobs.build_gold_layer(spark, silver, fresh_folder(spark, "gold"))


def refresh_lakehouse(spark, folder):
    use_job_settings(spark)
    return jobs.refresh_lakehouse(spark, read_feeds(spark, folder), fresh_folder(spark, "lakehouse"))


# Streams, replayed from the stored message table
def _replay(spark, folder, totals, schema, name):
    out = fresh_folder(spark, name)
    use_job_settings(spark)
    messages = read_messages(spark, f"{folder.rstrip('/')}/sensor_messages.parquet", streaming=True,
                             spread=True)
    query = telemetry.write_windows(totals(messages), f"{out}/table", f"{out}/checkpoint",
                                    available_now=True)
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{out}/table")


def stream_production_totals(spark, folder):
    return _replay(spark, folder, telemetry.production_totals, telemetry.PRODUCTION_WINDOWS,
                   "stream_production_totals")


def stream_consumption_totals(spark, folder):
    return _replay(spark, folder, telemetry.consumption_totals, telemetry.CONSUMPTION_WINDOWS,
                   "stream_consumption_totals")


def stream_low_tank_alerts(spark, folder):
    """Alerts from the consumption stream; the tank levels are stored first, so batches only look them up."""
    levels = f"{fresh_folder(spark, 'tank_levels')}/snapshot"
    _model(spark, folder).snapshot.write.parquet(levels)
    snapshot = spark.read.parquet(levels)
    return _replay(spark, folder, lambda messages: telemetry.low_tank_alerts(messages, snapshot), telemetry.LOW_TANK_ALERTS,
                   "stream_low_tank_alerts")


def run_telemetry_streams(spark, folder):
    """Run both window streams side by side until they stop; windows written per stream."""
    out = fresh_folder(spark, "telemetry")
    use_job_settings(spark)
    path = f"{folder.rstrip('/')}/sensor_messages.parquet"
    queries = telemetry.start_telemetry(read_messages(spark, path, streaming=True, spread=True),
                                        read_messages(spark, path, streaming=True, spread=True),
                                        out, available_now=True)
    for q in queries:
        q.awaitTermination()
    prod = spark.read.schema(telemetry.PRODUCTION_WINDOWS).parquet(f"{out}/stream_production")
    cons = spark.read.schema(telemetry.CONSUMPTION_WINDOWS).parquet(f"{out}/stream_consumption")
    return (prod.agg(F.lit("stream_production").alias("stream"),
                     F.count(F.lit(1)).cast("bigint").alias("windows"),
                     F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint").alias("readings"))
            .unionByName(cons.agg(F.lit("stream_consumption").alias("stream"),
                                  F.count(F.lit(1)).cast("bigint").alias("windows"),
                                  F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint")
                                  .alias("readings"))))
