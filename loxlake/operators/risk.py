"""Tank ledger, dry-out risk mart and the reports built on it.

The ledger runs one window per hospital over its daily rows. The window input
is already aggregated to hospital-day grain, so its partitions are bounded by
the calendar, not by how many readings a hospital sends. Rows without a
hospital name have no tank to follow, so they needn't meet and are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loxlake.functions.numeric import ratio, round_half_up

TIERS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
# Days to dry-out reported when a tank is not being drawn down.
NO_DRAW_DAYS = 999

MART_COLUMNS = ["date", "hospital_city", "hospital_name", "plant", "daily_consumption_tons",
                "daily_refill_tons", "net_change", "estimated_storage", "storage_capacity",
                "fill_pct", "min_refill_pct", "risk_score", "risk_level", "days_to_dryout"]


def daily_refills(deliveries: DataFrame) -> DataFrame:
    """Exact refill tonnage per date and hospital name."""
    return (deliveries.groupBy("date", "hospital_name")
            .agg(F.sum("refill_tons").alias("daily_refill_tons")))


def _ledger(*more: str) -> Window:
    """The rows of one tank in ledger order; with ``date``, those of one of its days."""
    order = [F.col(c).asc_nulls_first() for c in ("date", "plant", "hospital_city") if c not in more]
    return Window.partitionBy("_spread", "hospital_name", "hospital_key", *more).orderBy(*order)


def daily_net_flow(days: DataFrame, deliveries: DataFrame, hospitals_dim: DataFrame,
                   include_refill_only_days: bool = False) -> DataFrame:
    """Each consumption day of each tank with that day's refill, tank size and threshold.

    ``days`` holds daily totals: either ``fact_consumption``, whose rows name
    their tank, or ``daily_consumption``, whose rows go to every tank of their
    hospital's name. A name listed under several cities has several tanks and
    as many ledgers; refills without a name belong to none. Each is credited with the name's refills of a day once, on
    its first row of that day (lowest plant, then city, NULL first). By default
    refills on days without consumption have no row to land on and are lost;
    with ``include_refill_only_days`` such days get a zero-consumption row.

    Refills travel as rows of their own next to the daily totals. All are dealt
    out once, by hospital name, which serves the lookup of the tank, the day's
    refill and the running level alike. Totals without a name get neither tank
    nor refill; ``_spread``, a hash of the name, is one of the row for them, so
    that they don't gather in one task. ``running_inventory`` needs it too.
    """
    key = F.col("hospital_key") if "hospital_key" in days.columns else F.lit(None)
    uses = days.select("date", "plant", "hospital_city", "hospital_name", key.cast("bigint").alias("_key"),
                       F.col("daily_consumption_tons").alias("_used"))
    refills = daily_refills(deliveries.filter(F.col("hospital_name").isNotNull()))
    spread = F.when(F.col("hospital_name").isNull(), F.xxhash64("date", "plant", "hospital_city")).otherwise(F.xxhash64("hospital_name"))
    rows = (uses.unionByName(refills, allowMissingColumns=True).withColumn("_spread", spread)
            .repartition("_spread", "hospital_name"))
    tanks = hospitals_dim.select(F.xxhash64("hospital_name").alias("_hash"), F.col("hospital_name").alias("_name"),
                                 F.col("hospital_city").alias("_city"), "hospital_key", "storage_capacity", "min_refill_pct")
    own = ((F.col("_spread") == F.col("_hash")) & (F.col("hospital_name") == F.col("_name"))
           & (F.col("_key").isNull() | (F.col("_key") == F.col("hospital_key"))))
    whole_day = _ledger("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flow = rows.join(tanks, own, "left").withColumns({
        "_refill": F.sum("daily_refill_tons").over(whole_day), "_uses": F.count("_used").over(whole_day)})
    kept = F.col("_used").isNotNull()
    if include_refill_only_days:
        kept = kept | (F.col("_uses") == 0)
    previous_date = F.lag("date").over(_ledger())
    first_of_day = previous_date.isNull() | (previous_date != F.col("date"))
    refill = F.when(first_of_day, F.coalesce("_refill", F.lit(0))).otherwise(F.lit(0)).cast("decimal(28,6)")
    used = F.coalesce("_used", F.lit(0)).cast("decimal(28,6)")
    city = F.when(F.col("_used").isNull(), F.col("_city")).otherwise(F.col("hospital_city"))
    return (flow.filter(kept).withColumn("daily_refill_tons", refill)
            .select("date", "hospital_key", city.alias("hospital_city"), "hospital_name", "plant",
                    used.alias("daily_consumption_tons"), "daily_refill_tons",
                    (F.col("daily_refill_tons") - used).alias("net_change"), "storage_capacity", "min_refill_pct", "_spread"))


def running_inventory(net_flow: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Estimated tank level: full tank plus cumulative net flow, clamped.

    The clamp to [0, capacity] applies to the reported level only and is not
    fed back into the running sum, so overflow is banked and shortfall owed.
    If the flow doesn't start with the tanks' first days, ``before`` tells what
    those add up to (``hospital_name``, ``hospital_key``, ``net_change``).
    """
    if before is not None:  # a row without a date comes first in its ledger
        net_flow = net_flow.unionByName(before.withColumn("_spread", F.xxhash64("hospital_name")), allowMissingColumns=True)
    cap = F.col("storage_capacity")
    level = cap + F.sum("net_change").over(_ledger().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    clamped = F.when(cap.isNotNull(), F.least(F.greatest(level, F.lit(0)), cap))
    levels = net_flow.withColumn("estimated_storage", clamped).drop("_spread")
    return levels if before is None else levels.filter(F.col("date").isNotNull())


def tier(storage: Column, capacity: Column, threshold: Column, unknown_level: str = "LOW",
         high_factor: float = 2, medium: float = 0.5) -> Column:
    """Risk tier from exact decimal values; the first matching rule wins.

    CRITICAL below the refill threshold, HIGH below ``high_factor`` times it,
    MEDIUM below a ``medium`` fill ratio, else LOW.
    """
    # Types narrow enough that products and comparisons keep every decimal place within 38 digits.
    storage, threshold = storage.cast("decimal(24,6)"), threshold.cast("decimal(12,6)")
    hf = F.lit(str(high_factor)).cast("decimal(6,3)")
    med = F.lit(str(medium)).cast("decimal(18,6)")
    return (F.when(capacity.isNull() | storage.isNull(), F.lit(unknown_level))
            .when(storage < capacity * threshold, F.lit("CRITICAL"))
            .when(storage < capacity * threshold * hf, F.lit("HIGH"))
            .when(storage < med * capacity, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def classify_risk(inventory: DataFrame, unknown_level: str = "LOW", high_factor: float = 2,
                  medium: float = 0.5) -> DataFrame:
    """Fill ratio, risk score, tier and days to dry-out for each ledger row."""
    storage, cap = F.col("estimated_storage"), F.col("storage_capacity")
    fill = ratio(storage, cap)
    days = (F.when(storage.isNull(), F.lit(None).cast("double"))
            .when(F.col("daily_consumption_tons") > 0,
                  ratio(storage, F.col("daily_consumption_tons")))
            .otherwise(F.lit(float(NO_DRAW_DAYS))))
    return inventory.withColumns({
        "fill_pct": fill,
        "risk_score": F.lit(1.0) - fill,
        "risk_level": tier(storage, cap, F.col("min_refill_pct"), unknown_level, high_factor, medium),
        "days_to_dryout": days,
    })


def tank_ledger(days: DataFrame, deliveries: DataFrame, hospitals_dim: DataFrame,
                unknown_level: str = "LOW", include_refill_only_days: bool = False,
                high_factor: float = 2, medium: float = 0.5) -> DataFrame:
    """The classified ledger with exact decimal levels (see ``mart_dryout_risk``)."""
    flow = daily_net_flow(days, deliveries, hospitals_dim, include_refill_only_days)
    return classify_risk(running_inventory(flow), unknown_level, high_factor, medium)


def mart_dryout_risk(days: DataFrame, deliveries: DataFrame,
                     hospitals_dim: DataFrame, unknown_level: str = "LOW",
                     include_refill_only_days: bool = False) -> DataFrame:
    """Daily tank ledger per hospital with fill ratio, risk tier and days to dry-out."""
    return to_mart(tank_ledger(days, deliveries, hospitals_dim, unknown_level,
                               include_refill_only_days))


def to_mart(ledger: DataFrame) -> DataFrame:
    """Project a ledger onto the mart's columns, quantities as doubles."""
    doubles = {"daily_consumption_tons", "daily_refill_tons", "net_change", "estimated_storage",
               "storage_capacity", "min_refill_pct"}
    return ledger.select([F.col(c).cast("double").alias(c) if c in doubles else F.col(c)
                          for c in MART_COLUMNS])


# What decides between a hospital's rows: the greatest wins, NULL being least.
SNAPSHOT_ORDER = ["date", "plant", "hospital_city", "risk_score", "storage_capacity", "min_refill_pct"]


def _latest(order: list[str], cols: list[str]) -> Column:
    """Struct of ``cols`` from the row that is greatest by ``order`` (NULL least)."""
    return F.max_by(F.struct(*cols), F.struct(*[F.col(c).cast("double") if c in SNAPSHOT_ORDER[3:] else F.col(c) for c in order]))


def latest_snapshot(risk: DataFrame) -> DataFrame:
    """Each hospital's most recent mart row, however old.

    Ties on the date go to the greatest plant (NULL last), then city, then to
    the emptiest tank, so the mart and the ledger name the same row. A grouped
    ``max_by`` reduces map-side, so a hospital with a long history never
    gathers in one task.
    """
    rest = [c for c in risk.columns if c != "hospital_name"]
    return (risk.groupBy("hospital_name").agg(_latest(SNAPSHOT_ORDER, rest).alias("_row"))
            .select(*[F.col("_row." + c).alias(c) if c != "hospital_name" else F.col(c)
                      for c in risk.columns]))


def filter_snapshot(snapshot: DataFrame, city: str | None = None,
                    level: str | None = None) -> DataFrame:
    """Snapshot rows matching the optional city and tier, emptiest tank first."""
    out = snapshot
    if city is not None:
        out = out.filter(F.col("hospital_city") == F.lit(city))
    if level is not None:
        out = out.filter(F.col("risk_level") == F.lit(level))
    return (out.select("date", "hospital_city", "hospital_name", "plant", "fill_pct",
                       "risk_level", "days_to_dryout")
            .orderBy(F.col("fill_pct").asc_nulls_last(), F.col("hospital_name").asc_nulls_last()))


def risk_tier_counts(snapshot: DataFrame) -> DataFrame:
    """Hospitals in the snapshot, in total and per tier; absent tiers count 0."""
    lvl = F.col("risk_level")
    return snapshot.agg(F.count(F.lit(1)).cast("bigint").alias("total_hospitals"),
                        *[F.count_if(lvl == t).cast("bigint").alias(t.lower()) for t in TIERS])


def risk_headline(risk: DataFrame) -> DataFrame:
    """Critical hospital-days, hospitals monitored and hospitals ever critical."""
    crit = F.col("risk_level") == "CRITICAL"
    name = F.col("hospital_name")
    return risk.agg(F.count_if(crit).cast("bigint").alias("critical_hospital_days"),
                    F.count_distinct(name).cast("bigint").alias("hospitals_monitored"),
                    F.count_distinct(F.when(crit, name)).cast("bigint")
                    .alias("hospitals_ever_critical"))


def trailing_days(df: DataFrame, days: int, as_of=None, per: tuple[str, ...] = ()) -> DataFrame:
    """Rows with anchor - days <= date <= anchor (days + 1 dates).

    The anchor is ``as_of`` when given; else each ``per`` group's last date
    (via a grouped max joined back, which the planner broadcasts when small);
    else the table's last date, as a scalar subquery.
    """
    d = F.col("date")
    if as_of is not None:
        anchor = F.lit(as_of).cast("date")
        return df.filter((d >= F.date_sub(anchor, days)) & (d <= anchor))
    if per:
        anchors = df.groupBy(*per).agg(F.max("date").alias("_anchor"))
        cond = [df[k].eqNullSafe(anchors[k]) for k in per]
        joined = df.join(anchors, cond, "inner").drop(*[anchors[k] for k in per])
        a = F.col("_anchor")
        return joined.filter((d >= F.date_sub(a, days)) & (d <= a)).drop("_anchor")
    anchor = df.select(F.max("date")).scalar()
    return df.filter((d >= F.date_sub(anchor, days)) & (d <= anchor))


def risk_window_summary(risk: DataFrame, as_of="2024-12-31", days: int = 3) -> DataFrame:
    """Per hospital over the trailing window: latest fill, tier and days, lowest fill, mean use."""
    window = trailing_days(risk, days, as_of)
    latest = _latest(SNAPSHOT_ORDER, ["fill_pct", "risk_level", "days_to_dryout"])
    return (window.groupBy("hospital_city", "hospital_name")
            .agg(latest.alias("_l"), F.min("fill_pct").alias("min_fill_pct"),
                 F.avg("daily_consumption_tons").alias("avg_daily_consumption"))
            .select("hospital_city", "hospital_name",
                    F.col("_l.fill_pct").alias("latest_fill_pct"),
                    F.col("_l.risk_level").alias("latest_risk_level"),
                    F.col("_l.days_to_dryout").alias("latest_days_to_dryout"),
                    "min_fill_pct", "avg_daily_consumption"))


def lowest_fill(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k summary rows with the lowest latest fill (a top-k report)."""
    return summary.orderBy(F.col("latest_fill_pct").asc_nulls_last(),
                           F.col("hospital_name").asc_nulls_last(),
                           F.col("hospital_city").asc_nulls_last()).limit(k)


def _tier_rank(c: Column) -> Column:
    return (F.when(c == "CRITICAL", 0).when(c == "HIGH", 1)
            .when(c == "MEDIUM", 2).when(c == "LOW", 3).otherwise(4))


def active_alerts(snapshot: DataFrame) -> DataFrame:
    """CRITICAL then HIGH hospitals, emptiest first; unbounded days become NULL."""
    days = F.col("days_to_dryout")
    return (snapshot.filter(F.col("risk_level").isin("CRITICAL", "HIGH"))
            .select("date", "hospital_city", "hospital_name", "risk_level", "fill_pct",
                    F.when(days < NO_DRAW_DAYS, days).alias("days_to_dryout"))
            .orderBy(_tier_rank(F.col("risk_level")), F.col("fill_pct").asc_nulls_last(),
                     F.col("hospital_name").asc_nulls_last()))


def critical_alerts(snapshot: DataFrame) -> DataFrame:
    """One dispatch alert per hospital whose latest row is CRITICAL."""
    return (snapshot.filter(F.col("risk_level") == "CRITICAL")
            .select(F.lit("CRITICAL").alias("severity"),
                    F.col("hospital_name").alias("hospital"),
                    F.col("hospital_city").alias("city"),
                    round_half_up(F.col("fill_pct").cast("decimal(38,12)") * 100, 1)
                    .alias("fill_percent"),
                    round_half_up(F.col("days_to_dryout"), 1).alias("days_to_dryout"),
                    F.format_string("Dispatch truck to %s immediately", F.col("hospital_name"))
                    .alias("action")))


def most_critical(risk: DataFrame, k: int = 5) -> DataFrame:
    """The k hospitals with the most CRITICAL days (a top-k report)."""
    return (risk.filter((F.col("risk_level") == "CRITICAL") & F.col("hospital_name").isNotNull())
            .groupBy("hospital_name").agg(F.count(F.lit(1)).cast("bigint").alias("critical_days"))
            .orderBy(F.col("critical_days").desc(), F.col("hospital_name").asc()).limit(k))


def risk_evolution(risk: DataFrame, k: int = 5) -> DataFrame:
    """Full fill history of the k most critical hospitals.

    A hospital's history, bounded by the calendar, travels with its count of
    CRITICAL days, so the mart is computed once for both.
    """
    critical = F.count_if(F.col("risk_level") == "CRITICAL")
    cols = ["date", "hospital_city", "plant", "fill_pct", "risk_level"]
    return (risk.filter(F.col("hospital_name").isNotNull()).groupBy("hospital_name")
            .agg(critical.alias("_days"), F.collect_list(F.struct(*cols)).alias("_history"))
            .filter(F.col("_days") > 0).orderBy(F.col("_days").desc(), "hospital_name").limit(k)
            .select("hospital_name", F.inline("_history"))
            .select("date", "hospital_city", "hospital_name", "plant", "fill_pct", "risk_level")
            .orderBy("hospital_name", "date", F.col("plant").asc_nulls_first()))


def hospital_history(risk: DataFrame, deliveries: DataFrame, hospital: str | None = None) -> DataFrame:
    """One hospital's daily fill with its deliveries, delivery-only days included.

    By default the hospital whose latest row is CRITICAL with the lowest fill,
    else the first by name. Its history, bounded by the calendar, travels with
    its latest row, so the mart is computed once.
    """
    name = F.col("hospital_name")
    row = F.struct("date", F.lit(True).alias("mart"), "plant", "hospital_city", "fill_pct", "risk_level",
                   F.lit(None).cast("decimal(38,6)").alias("refill_tons"))
    drop = F.struct("date", F.lit(False).alias("mart"), *[F.lit(None).cast("string").alias(c) for c in ("plant", "hospital_city")],
                    F.lit(None).cast("double").alias("fill_pct"), F.lit(None).cast("string").alias("risk_level"),
                    F.col("daily_refill_tons").cast("decimal(38,6)").alias("refill_tons"))
    drops = daily_refills(deliveries)
    if hospital is not None:
        events = (risk.filter(name == hospital).select("hospital_name", F.inline(F.array(row)))
                  .unionByName(drops.filter(name == hospital).select("hospital_name", F.inline(F.array(drop)))))
    else:
        hospitals = risk.filter(name.isNotNull()).groupBy("hospital_name").agg(
            _latest(SNAPSHOT_ORDER, ["fill_pct", "risk_level"]).alias("_now"), F.collect_list(row).alias("_rows"))
        critical = F.col("_now.risk_level") == "CRITICAL"
        pick = hospitals.orderBy(F.when(critical, 0).otherwise(1), F.when(critical, F.col("_now.fill_pct")).asc_nulls_last(), name).limit(1)
        by_name = drops.groupBy("hospital_name").agg(F.collect_list(drop).alias("_drops"))
        events = (pick.join(by_name, "hospital_name", "left")
                  .select("hospital_name", F.inline(F.concat("_rows", F.coalesce("_drops", F.array().cast(by_name.schema["_drops"].dataType))))))
    last = F.max_by(F.struct("fill_pct", "risk_level"), F.struct("mart", "plant", "hospital_city", -F.col("fill_pct")))
    return (events.groupBy("hospital_name", "date").agg(last.alias("_l"), F.sum("refill_tons").cast("double").alias("refill_tons"))
            .select("hospital_name", "date", F.col("_l.fill_pct").alias("fill_pct"), F.col("_l.risk_level").alias("risk_level"), "refill_tons")
            .orderBy("date"))


def _at_threshold() -> Column:
    """Whether a ledger row is at or below its refill threshold, in types that keep every decimal place."""
    threshold = F.col("storage_capacity") * F.col("min_refill_pct").cast("decimal(12,6)")
    return F.col("estimated_storage").cast("decimal(24,6)") <= threshold


def refill_triggers(ledger: DataFrame) -> DataFrame:
    """Ledger rows at or below the refill threshold, compared in exact decimals."""
    amounts = [F.col(c).cast("double").alias(c) for c in ("estimated_storage", "storage_capacity", "min_refill_pct")]
    return ledger.filter(_at_threshold()).select("date", "hospital_city", "hospital_name", "plant", *amounts, "risk_level")


# Refill deadline each tier calls for: tier, action text, hours (NULL = normal schedule).
REFILL_ACTIONS = [
    ("CRITICAL", "Dispatch truck now", 0),
    ("HIGH", "Urgent refill within 24h", 24),
    ("MEDIUM", "Planned refill within 72h", 72),
    ("LOW", "Normal schedule", None),
]


def refill_actions(snapshot: DataFrame) -> DataFrame:
    """The refill action and deadline for each hospital's latest tier."""
    lvl = F.col("risk_level")
    action = F.lit(None).cast("string")
    hours = F.lit(None).cast("int")
    for name, text, h in reversed(REFILL_ACTIONS):
        action = F.when(lvl == name, F.lit(text)).otherwise(action)
        hours = F.when(lvl == name, F.lit(h).cast("int")).otherwise(hours)
    return snapshot.select("hospital_city", "hospital_name", "risk_level",
                           action.alias("action"), hours.alias("deadline_hours"))


def refill_lead_times(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from each refill-trigger day to the hospital's next delivery.

    An as-of lookup written as a window: trigger days and delivery days of a
    hospital are unioned and ordered by date, and each trigger takes the
    first delivery date at or after it, the last one seen when reading the
    dates backwards (a delivery on the trigger day counts). Each hospital's partition holds at
    most two rows per calendar day. A trigger with no later delivery gets
    NULL lead time.
    """
    triggers = (ledger.filter(F.col("hospital_name").isNotNull() & _at_threshold())
                .select("hospital_name", "date").distinct()
                .select("hospital_name", "date", F.lit(True).alias("_trigger"),
                        F.lit(None).cast("date").alias("_delivery")))
    drops = (deliveries.filter(F.col("hospital_name").isNotNull()).select("hospital_name", "date").distinct()
             .select("hospital_name", "date", F.lit(False).alias("_trigger"), F.col("date").alias("_delivery")))
    ahead = (Window.partitionBy("hospital_name").orderBy(F.col("date").desc(), F.col("_trigger"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = triggers.unionByName(drops)
    nxt = F.last("_delivery", ignorenulls=True).over(ahead)
    return (events.withColumn("next_delivery", nxt).filter(F.col("_trigger"))
            .select("hospital_name", F.col("date").alias("trigger_date"), "next_delivery",
                    F.datediff("next_delivery", "date").cast("int").alias("lead_days")))
