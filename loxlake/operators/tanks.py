"""Hospital tanks as they physically were, stretches of critical risk, and lasting changes of demand.

All of these walk through a hospital's days in order. They do so by windows over daily rows, whose
number per hospital the calendar bounds, after readings have been summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loxlake.functions.numeric import ratio

AMOUNT = "decimal(28,6)"
# Days are joined over spans of 1, 2, 4, ... days; so many doublings reach over 89 years of daily rows.
DOUBLINGS = 15


def _amount(x: Column) -> Column:
    return x.cast(AMOUNT)


def _within(x: Column, low: Column, high: Column) -> Column:
    return F.least(high, F.greatest(low, x))


def physical_tank_levels(consumption: DataFrame, deliveries: DataFrame, hospitals_dim: DataFrame) -> DataFrame:
    """Daily level, overflow and shortfall of every tank of known size.

    Readings and deliveries belong to the tank whose city and name both equal theirs. A tank is full
    before its first row. What overflows is lost, and a shortfall isn't owed to the next delivery.

    A day moves the level by its net flow and limits it to the tank. Two such limited moves in a row
    are again one, with limits of its own. So the days up to each date are joined in spans of doubling
    length, as running totals would be, instead of one after another.
    """
    key = ["hospital_city", "hospital_name"]
    used = consumption.groupBy(*key, "date").agg(F.sum("consumption_tons").alias("used"))
    filled = deliveries.groupBy(*key, "date").agg(F.sum("refill_tons").alias("filled"))
    days = (used.unionByName(filled, allowMissingColumns=True).groupBy(*key, "date")
            .agg(*[_amount(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("used", "filled")]))
    tanks = hospitals_dim.filter(F.col("storage_capacity") > 0).select(*key, _amount(F.col("storage_capacity")).alias("size"))
    order = Window.partitionBy(*key).orderBy("date")
    size, flow = F.col("size"), _amount(F.col("filled") - F.col("used"))
    rows = days.join(tanks, key).withColumn("move", F.struct(flow.alias("by"), _amount(F.lit(0)).alias("low"), size.alias("high")))
    for doubling in range(DOUBLINGS):
        rows = rows.withColumn("earlier", F.lag("move", 1 << doubling).over(order))
        by, low, high = (F.col(f"move.{c}") for c in ("by", "low", "high"))
        joined = F.struct(_amount(F.col("earlier.by") + by).alias("by"),
                          _within(_amount(F.col("earlier.low") + by), low, high).alias("low"),
                          _within(_amount(F.col("earlier.high") + by), low, high).alias("high"))
        rows = rows.withColumn("move", F.when(F.col("earlier").isNull(), F.col("move")).otherwise(joined))
    rows = rows.withColumn("level", _within(_amount(size + F.col("move.by")), F.col("move.low"), F.col("move.high")))
    rows = rows.withColumn("raw", _amount(F.coalesce(F.lag("level").over(order), size) + flow))
    above, below = F.greatest(F.col("raw") - size, F.lit(0)), F.greatest(-F.col("raw"), F.lit(0))
    amounts = {"consumption_tons": F.col("used"), "refill_tons": F.col("filled"), "storage_capacity": size, "level_tons": F.col("level"),
               "overflow_tons": above, "shortfall_tons": below}
    return rows.select(*key, "date", *[x.cast("double").alias(c) for c, x in amounts.items()], ratio(F.col("level"), size).alias("fill_pct"))


def critical_episodes(risk: DataFrame) -> DataFrame:
    """Every unbroken run of CRITICAL dates of a hospital, and the days of warning before it.

    A date has the worst tier of its mart rows. Dates without rows don't end a run. The warning is the
    run of HIGH dates directly before, counted in calendar days up to the episode's start.
    """
    level = F.col("risk_level")
    tier = F.when(F.max(level == "CRITICAL"), "CRITICAL").when(F.max(level == "HIGH"), "HIGH").otherwise("LOW")
    days = risk.groupBy("hospital_name", "date").agg(tier.alias("tier"), F.min("fill_pct").alias("fill"))
    hospital = Window.partitionBy("hospital_name")
    order = hospital.orderBy("date")
    changed = F.when(F.col("tier") == F.lag("tier").over(order), 0).otherwise(1)
    runs = (days.withColumns({"changed": changed, "last": F.max("date").over(hospital)}).withColumn("run", F.sum("changed").over(order))
            .groupBy("hospital_name", "run", "tier", "last")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"), F.min("fill").alias("fill")))
    before = F.lag(F.struct("tier", "start_date")).over(hospital.orderBy("run"))
    warning = F.when(F.col("before.tier") == "HIGH", F.datediff("start_date", "before.start_date")).otherwise(0)
    return (runs.withColumn("before", before).filter(F.col("tier") == "CRITICAL")
            .select("hospital_name", "start_date", "end_date", F.col("days").alias("critical_days"), F.col("fill").alias("lowest_fill"),
                    warning.cast("int").alias("warning_days"), (F.col("end_date") == F.col("last")).alias("ongoing")))


def demand_level_shifts(consumption: DataFrame, min_dates: int = 28) -> DataFrame:
    """The date on which each hospital's daily demand moved to another level.

    It is the date that leaves the smallest squared differences from the means before it and from it on,
    with ``min_dates`` observed dates on either side at least; ties go to the earliest. What a split
    explains follows from running sums: with n dates and a total T, of which k dates and a sum S come
    before, it takes (n S - k T)^2 / (n k (n - k)) off the squared differences from the overall mean.
    Hospitals whose days are all equal, and those with too few dates, have no shift.
    """
    daily = (consumption.filter(F.col("hospital_name").isNotNull()).groupBy("hospital_name", "date")
             .agg(F.sum("consumption_tons").cast("decimal(16,6)").alias("tons")))
    hospital = Window.partitionBy("hospital_name")
    earlier = hospital.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    tons, whole = F.col("tons"), "decimal(6,0)"
    rows = daily.withColumns({
        "n": F.count("*").over(hospital), "total": F.sum(tons).over(hospital).cast("decimal(16,6)"),
        "squares": F.sum((tons * tons).cast("decimal(38,12)")).over(hospital),
        "k": F.count("*").over(earlier), "sum": F.coalesce(F.sum(tons).over(earlier), F.lit(0)).cast("decimal(16,6)")})
    n, k = F.col("n"), F.col("k")
    apart = (n.cast(whole) * F.col("sum") - k.cast(whole) * F.col("total")).cast("decimal(19,6)")
    gain = (apart * apart).cast("decimal(38,12)") / (k * (n - k)).cast("decimal(12,0)")
    best = F.max_by(F.struct("date", "k", "sum", "gain"), F.struct("gain", -F.datediff("date", F.lit("1970-01-01").cast("date"))))
    found = (rows.filter((k >= min_dates) & (n - k >= min_dates)).withColumn("gain", gain)
             .groupBy("hospital_name", "n", "total", "squares").agg(best.alias("best")))
    before, after = F.col("best.sum"), F.col("total") - F.col("best.sum")
    spread = (n.cast(whole) * F.col("squares") - (F.col("total") * F.col("total"))).cast("double")  # n times the squared differences
    explained = F.least(F.lit(1.0), F.col("best.gain").cast("double") / spread)
    return found.filter(spread > 0).select("hospital_name", F.col("best.date").alias("shift_date"), ratio(before, F.col("best.k")).alias("before_tons"),
                                           ratio(after, n - F.col("best.k")).alias("after_tons"), explained.alias("explained"))
