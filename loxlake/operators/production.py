"""Plant production reports and plant-side checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loxlake.functions.numeric import ratio
from loxlake.operators.risk import trailing_days


def _mean(c: str):
    """Mean as an exact decimal sum over a count, then a double."""
    return F.avg(F.col(c)).cast("double")


def _latest_stored():
    """stored_tons of the latest row, ties to the greatest stored_tons (NULL least)."""
    return F.max(F.struct(F.col("date"), F.col("stored_tons")))["stored_tons"].cast("double")


def production_summary(fact_production: DataFrame, as_of="2024-12-31", days: int = 30) -> DataFrame:
    """Per plant over the days back from ``as_of``: mean and total output, latest level, utilisation."""
    window = trailing_days(fact_production, days, as_of)
    return (window.groupBy("plant")
            .agg(_mean("production_tons").alias("avg_production_tons"),
                 F.sum("production_tons").cast("double").alias("total_production_tons"),
                 _latest_stored().alias("latest_stored_tons"),
                 F.avg(F.col("utilisation_pct").cast("decimal(20,12)")).cast("double").alias("avg_utilisation")))


def plant_status(fact_production: DataFrame, days: int = 30) -> DataFrame:
    """Per plant over the days before the table's last date; silent plants drop out."""
    window = trailing_days(fact_production, days)
    return (window.groupBy("plant")
            .agg(_mean("production_tons").alias("avg_production_tons"),
                 F.avg(F.col("utilisation_pct").cast("decimal(20,12)")).cast("double").alias("avg_utilisation")))


def plant_kpis(fact_production: DataFrame, days: int = 30) -> DataFrame:
    """Per plant over the days before its own last reading."""
    window = trailing_days(fact_production, days, per=("plant",))
    return (window.groupBy("plant")
            .agg(_mean("production_tons").alias("avg_production_tons"),
                 F.avg(F.col("utilisation_pct").cast("decimal(20,12)")).cast("double").alias("avg_utilisation"),
                 _latest_stored().alias("latest_stored_tons")))


def monthly_output(fact_production: DataFrame) -> DataFrame:
    """Tons produced per calendar month and plant."""
    return (fact_production.groupBy(F.trunc("date", "month").alias("month_start"), "plant")
            .agg(F.sum("production_tons").cast("double").alias("production_tons")))


def plant_utilisation(fact_production: DataFrame) -> DataFrame:
    """All-time mean utilisation per plant, lowest first."""
    return (fact_production.groupBy("plant").agg(F.avg(F.col("utilisation_pct").cast("decimal(20,12)")).cast("double").alias("avg_utilisation"))
            .orderBy(F.col("avg_utilisation").asc_nulls_last(), F.col("plant").asc_nulls_last()))


def plant_history(fact_production: DataFrame, plant: str | None = None) -> DataFrame:
    """One plant's production and storage series; default the first plant by name."""
    name = F.lit(plant) if plant is not None else fact_production.select(F.min("plant")).scalar()
    return (fact_production.filter(F.col("plant") == name)
            .select("date", "plant", "production_tons", "stored_tons", "delivered_tons")
            .orderBy("date"))


def effective_capacity(plants_dim: DataFrame) -> DataFrame:
    """Rated output and storage scaled by their efficiencies; variable cost per ton."""
    return plants_dim.select(
        "plant",
        (F.col("max_daily_prod") * F.col("prod_efficiency")).cast("double").alias("effective_daily_prod"),
        (F.col("max_storage") * F.col("storage_efficiency")).cast("double").alias("effective_storage"),
        (F.col("cost_energy") + F.col("other_cost")).cast("double").alias("variable_cost_per_ton"))


def _reading_order(*cols):
    return Window.partitionBy("plant").orderBy(*cols)


def storage_balance(production: DataFrame) -> DataFrame:
    """Residual of stored(t) = stored(t-1) + production - delivered per reading.

    The window is partitioned by plant; a plant reports about once a day, so
    each partition is bounded by the calendar.
    """
    order = _reading_order(F.col("event_ts").asc_nulls_first(),
                           F.col("production_tons").asc_nulls_first(),
                           F.col("stored_tons").asc_nulls_first(),
                           F.col("delivered_tons").asc_nulls_first())
    expected = (F.lag("stored_tons").over(order) + F.col("production_tons")
                - F.coalesce(F.col("delivered_tons"), F.lit(0)))
    rows = production.filter(F.col("plant").isNotNull()).withColumn("_expected", expected)
    return rows.select("plant", "event_ts",
                       F.col("production_tons").cast("double").alias("production_tons"),
                       F.col("stored_tons").cast("double").alias("stored_tons"),
                       F.col("delivered_tons").cast("double").alias("delivered_tons"),
                       F.col("_expected").cast("double").alias("expected_stored"),
                       (F.col("stored_tons") - F.col("_expected")).cast("double").alias("residual"))


def plant_dispatches(production: DataFrame) -> DataFrame:
    """Readings that record a truck load leaving, with days since the previous one."""
    order = _reading_order(F.col("event_ts").asc_nulls_first(), F.col("delivered_tons").asc())
    rows = production.filter(F.col("plant").isNotNull() & F.col("delivered_tons").isNotNull())
    return rows.select("plant", "event_ts", "date",
                       F.col("delivered_tons").cast("double").alias("delivered_tons"),
                       F.datediff(F.col("date"), F.lag("date").over(order))
                       .cast("int").alias("days_since_previous"))


def capacity_violations(production: DataFrame, plants_dim: DataFrame) -> DataFrame:
    """Readings above the plant's storage capacity or rated daily production."""
    limits = plants_dim.select("plant", "max_daily_prod", "max_storage")
    over_storage = F.coalesce(F.col("stored_tons") > F.col("max_storage"), F.lit(False))
    over_prod = F.coalesce(F.col("production_tons") > F.col("max_daily_prod"), F.lit(False))
    return (production.join(limits, "plant", "inner")
            .filter(over_storage | over_prod)
            .select("plant", "event_ts",
                    F.col("production_tons").cast("double").alias("production_tons"),
                    F.col("stored_tons").cast("double").alias("stored_tons"),
                    F.col("max_daily_prod").cast("double").alias("max_daily_prod"),
                    F.col("max_storage").cast("double").alias("max_storage"),
                    over_storage.alias("over_storage"), over_prod.alias("over_production")))


def monthly_plant_totals(fact_production: DataFrame) -> DataFrame:
    """Per month ('yyyy-MM') and plant: exact tonnage, utilisation and level means."""
    return (fact_production.groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), "plant")
            .agg(F.sum("production_tons").alias("total_production_tons"),
                 F.avg(F.col("utilisation_pct").cast("decimal(20,12)")).cast("double").alias("avg_utilisation"),
                 F.avg("stored_tons").alias("avg_stored_tons"),
                 F.avg("production_tons").alias("avg_production_tons")))


def plant_efficiency(fact_production: DataFrame, plants_dim: DataFrame) -> DataFrame:
    """Monthly storage utilisation, output against rating and cost per ton produced."""
    costs = plants_dim.select("plant", "max_storage", "max_daily_prod",
                              (F.col("cost_energy") + F.col("other_cost")).alias("_unit_cost"),
                              "fixed_monthly_cost")
    monthly = monthly_plant_totals(fact_production).join(costs, "plant", "left")
    tons = F.col("total_production_tons")
    total_cost = tons * F.col("_unit_cost") + F.col("fixed_monthly_cost")
    return monthly.select(
        "year_month", "plant",
        ratio(F.col("avg_stored_tons"), F.col("max_storage")).alias("storage_utilisation"),
        ratio(F.col("avg_production_tons"), F.col("max_daily_prod")).alias("production_ratio"),
        ratio(total_cost, tons).alias("cost_per_ton"))


def oxygen_balance(production: DataFrame, deliveries: DataFrame, trucks_dim: DataFrame, consumption: DataFrame) -> DataFrame:
    """Tons produced, dispatched, delivered and consumed per month and plant, and what lies between them.

    A delivery counts for its truck's home plant, or for none if the truck is unknown. Each feed is summed
    before they meet, deliveries by truck first, and the sums are stacked, so no month or plant is lost.
    """
    month = F.date_format("date", "yyyy-MM").alias("year_month")
    made = production.groupBy(month, "plant").agg(F.sum("production_tons").alias("produced_tons"), F.sum("delivered_tons").alias("dispatched_tons"))
    drops = deliveries.groupBy(month, "truck").agg(F.sum("refill_tons").alias("delivered_tons"))
    drops = drops.join(trucks_dim.select("truck", "plant"), "truck", "left").drop("truck")
    used = consumption.groupBy(month, "plant").agg(F.sum("consumption_tons").alias("consumed_tons"))
    steps = ["produced_tons", "dispatched_tons", "delivered_tons", "consumed_tons"]
    total = (made.unionByName(drops, allowMissingColumns=True).unionByName(used, allowMissingColumns=True)
             .groupBy("year_month", "plant").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in steps]))
    return total.select("year_month", "plant", *[F.col(c).cast("double").alias(c) for c in steps],
                        (F.col("dispatched_tons") - F.col("delivered_tons")).cast("double").alias("transit_difference"),
                        (F.col("delivered_tons") - F.col("consumed_tons")).cast("double").alias("hospital_stock_change"))
