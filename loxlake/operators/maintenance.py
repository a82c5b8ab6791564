"""Planned plant shutdowns: status, timeline, counts and zone conflicts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loxlake.functions.numeric import ratio

# Far above the rounding of a zone's summed means, far below any amount that matters.
MEAN_ROUNDING = Decimal("0.000000000001")
STATUSES = [("OVERDUE", "overdue"), ("DUE_SOON", "due_soon"), ("OK", "on_schedule")]


def maintenance_status(calendar: DataFrame, as_of="2026-06-05", soon_days: int = 90) -> DataFrame:
    """Next shutdown per plant and whether it is overdue, due soon or on schedule.

    Adding whole years goes through ``add_months``, which moves 29 February to
    28 February in a common year.
    """
    next_due = F.add_months(F.col("last_shutdown"), F.col("interval_years") * 12)
    days = F.datediff(next_due, F.lit(as_of).cast("date"))
    status = (F.when(days < 0, F.lit("OVERDUE")).when(days < soon_days, F.lit("DUE_SOON"))
              .otherwise(F.lit("OK")))
    return (calendar.select("plant", "zone", "last_shutdown", "duration_days", "interval_years",
                            next_due.alias("next_due"), days.cast("int").alias("days_until_due"),
                            status.alias("status"))
            .orderBy("days_until_due", "plant"))


def maintenance_timeline(status: DataFrame) -> DataFrame:
    """Last and next shutdown interval per plant, each [start, start + duration)."""
    phases = F.array(
        F.struct(F.lit("last").alias("phase"), F.col("last_shutdown").alias("start_date")),
        F.struct(F.lit("next").alias("phase"), F.col("next_due").alias("start_date")))
    return (status.select("plant", "duration_days", "status", F.inline(phases))
            .select("plant", "phase", "start_date",
                    F.date_add("start_date", F.col("duration_days")).alias("end_date"), "status"))


def maintenance_counts(status: DataFrame) -> DataFrame:
    """Plants overdue, due soon and on schedule; absent statuses count 0."""
    return status.agg(*[F.count_if(F.col("status") == s).cast("bigint").alias(name)
                        for s, name in STATUSES])


def maintenance_conflicts(timeline: DataFrame, calendar: DataFrame, gap_days: int = 60,
                          bucket_days: int = 30) -> DataFrame:
    """Pairs of plants in one zone whose next shutdowns come under ``gap_days`` apart.

    Of a pair, the interval that starts first (ties: ends first, then plant)
    is "first"; the gap runs from its end to the other's start and is
    negative on overlap. This is a range join: the other interval must start
    in [first.start, first.end + gap_days). Each interval is exploded over the
    time buckets its reach covers and each start falls in one bucket, so an
    equi-join on (zone, bucket) yields only nearby candidates, never every
    pair in a zone, and an exact filter finishes the job.
    """
    zones = calendar.select("plant", "zone").filter(F.col("zone").isNotNull())
    nxt = timeline.filter(F.col("phase") == "next").join(zones, "plant", "inner")
    epoch = F.lit("1970-01-01").cast("date")
    start_day = F.datediff(F.col("start_date"), epoch)
    reach_end = F.datediff(F.col("end_date"), epoch) + F.lit(gap_days - 1)
    lo = F.floor(start_day / bucket_days)
    hi = F.greatest(lo, F.floor(reach_end / bucket_days))
    first = nxt.select("zone", F.col("plant").alias("p1"), F.col("start_date").alias("s1"),
                       F.col("end_date").alias("e1"), F.explode(F.sequence(lo, hi)).alias("bucket"))
    other = nxt.select("zone", F.col("plant").alias("p2"), F.col("start_date").alias("s2"),
                       F.col("end_date").alias("e2"), lo.alias("bucket"))
    gap = F.datediff(F.col("s2"), F.col("e1"))
    ordered = F.struct("s1", "e1", "p1") < F.struct("s2", "e2", "p2")
    pairs = (first.join(other, ["zone", "bucket"], "inner")
             .filter(ordered & (F.col("s2") >= F.col("s1")) & (gap < gap_days)))
    a_is_1 = F.col("p1") < F.col("p2")
    return pairs.select(
        "zone", F.least("p1", "p2").alias("plant_a"), F.greatest("p1", "p2").alias("plant_b"),
        F.when(a_is_1, F.col("s1")).otherwise(F.col("s2")).alias("start_a"),
        F.when(a_is_1, F.col("s2")).otherwise(F.col("s1")).alias("start_b"),
        gap.cast("int").alias("gap"))


def shutdown_plan(status: DataFrame, as_of="2026-06-05", gap_days: int = 60) -> DataFrame:
    """Each plant's next shutdown at the earliest date that keeps its zone's plants ``gap_days`` apart.

    The plants of a zone go one after another, in order of their due dates, then names; a plant without
    a zone is alone. Counted from the time that all earlier plants of the zone take together, gaps
    included, a plant starts at the latest such date of itself and those before it, which is a running
    maximum over running sums.
    """
    epoch = F.lit("1970-01-01").cast("date")
    due = F.datediff(F.greatest("next_due", F.lit(as_of).cast("date")), epoch)
    order = Window.partitionBy("zone", F.when(F.col("zone").isNull(), F.col("plant"))).orderBy("next_due", "plant")
    earlier = F.coalesce(F.sum(F.col("duration_days") + gap_days).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    latest = F.max(due - F.col("_earlier")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.date_add(epoch, (F.col("_earlier") + F.col("_latest")).cast("int"))
    return (status.withColumn("_earlier", earlier).withColumn("_latest", latest).withColumn("planned_start", start)
            .select("plant", "zone", "next_due", "planned_start", F.date_add("planned_start", F.col("duration_days")).alias("planned_end"),
                    F.datediff("planned_start", "next_due").cast("int").alias("delay_days")))


def plant_outage_impact(status: DataFrame, production: DataFrame, consumption: DataFrame) -> DataFrame:
    """Whether the other plants of a plant's supply zone could carry the zone's demand without it.

    Output is a plant's mean reading; demand is what hospitals drew from it per observed date. A
    plant without a zone stands alone. Means keep 17 decimal places, so means that are equal
    as fractions differ by no more than ``MEAN_ROUNDING`` and count as covered.
    """
    def mean(total: Column, count: Column) -> Column:
        return F.try_divide(total.cast("decimal(24,6)"), count.cast("decimal(10,0)"))

    tons = F.col("production_tons")
    output = production.groupBy("plant").agg(mean(F.sum(tons), F.count(tons)).alias("_output"))
    drawn = consumption.groupBy("plant").agg(F.sum("consumption_tons").alias("_drawn"))
    dates = consumption.select(F.count_distinct("date")).scalar()
    zone = Window.partitionBy("zone", F.when(F.col("zone").isNull(), F.col("plant")))
    own = F.coalesce("_output", F.lit(0))
    plants = (status.select("plant", "zone", "next_due").join(output, "plant", "left").join(drawn, "plant", "left")
              .select("plant", "zone", "next_due", (F.sum(own).over(zone) - own).alias("_left"),
                      F.coalesce(mean(F.sum("_drawn").over(zone), dates), F.lit(0)).alias("_demand")))
    left, demand = F.col("_left"), F.col("_demand")
    return plants.select("plant", "zone", "next_due", demand.cast("double").alias("zone_demand"),
                         left.cast("double").alias("remaining_output"),
                         ((ratio(left, demand) - 1) * 100).alias("headroom_percent"),
                         (left - demand >= -F.lit(MEAN_ROUNDING)).alias("covered"))
