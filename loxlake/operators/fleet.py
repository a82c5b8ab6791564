"""Truck use and the dispatch list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.functions.numeric import ratio


def truck_utilisation(deliveries: DataFrame, trucks_dim: DataFrame) -> DataFrame:
    """Per month and truck: trips, tons delivered, and their share of what the trips could carry.

    Deliveries are summed before the join. A truck that is not in the master keeps its row
    without plant, capacity and utilisation.
    """
    monthly = (deliveries.groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), "truck")
               .agg(F.count(F.lit(1)).alias("trips"), F.sum("refill_tons").alias("delivered_tons")))
    tons, capacity = F.col("delivered_tons"), F.col("max_capacity_tons")
    return (monthly.join(trucks_dim.select("truck", "plant", "max_capacity_tons"), "truck", "left")
            .select("year_month", "truck", "plant", capacity.cast("double").alias("max_capacity_tons"), "trips",
                    tons.cast("double").alias("delivered_tons"), ratio(tons, capacity * F.col("trips")).alias("utilisation")))


def refill_dispatch_plan(snapshot: DataFrame, trucks_dim: DataFrame) -> DataFrame:
    """Tons to bring to each CRITICAL or HIGH hospital, and its plant's cheapest truck for them.

    ``snapshot`` holds each hospital's latest ledger row with exact levels. Trucks of one plant
    with equal tariff and capacity differ in name only, so the first name stands for all of them
    and a hospital meets tariffs, not trucks. Ties go to fewer trips, then to the first name.
    """
    tariff = ["max_capacity_tons", "flat_delivery_fare", "variable_rate"]
    trucks = (trucks_dim.dropna(subset=tariff).filter(F.col("max_capacity_tons") > 0)
              .groupBy("plant", *tariff).agg(F.min("truck").alias("truck")))
    refill = (F.col("storage_capacity") - F.col("estimated_storage")).cast("decimal(18,6)")
    keys = ["hospital_name", "hospital_city", "risk_level", "plant", "refill_tons"]
    at_risk = (snapshot.filter(F.col("risk_level").isin("CRITICAL", "HIGH"))
               .withColumn("refill_tons", refill).select(*keys))
    full = F.expr("refill_tons div max_capacity_tons")
    trips = full + F.when(full * F.col("max_capacity_tons") < F.col("refill_tons"), 1).otherwise(0)
    # Types narrow enough that the sum keeps every decimal place within 38 digits.
    cost = (trips.cast("decimal(9,0)") * F.col("flat_delivery_fare")
            + F.col("refill_tons") * F.lit(1000) * F.col("variable_rate").cast("decimal(9,6)"))
    choice = F.when(F.col("truck").isNotNull(), F.struct(cost.alias("cost"), trips.alias("trips"), F.col("truck")))
    return (at_risk.join(trucks, "plant", "left").groupBy(*keys).agg(F.min(choice).alias("best"))
            .select("hospital_name", "hospital_city", "risk_level", "plant", F.col("refill_tons").cast("double").alias("refill_tons"),
                    "best.truck", "best.trips", F.col("best.cost").cast("double").alias("delivery_cost")))
