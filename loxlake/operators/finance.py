"""Monthly profit and loss per plant and the financial reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loxlake.functions.numeric import ratio
from loxlake.operators.production import monthly_plant_totals

FINANCIAL_COLUMNS = ["year_month", "plant", "total_production_tons", "avg_utilisation",
                     "variable_cost", "fixed_monthly_cost", "total_cost", "total_revenue",
                     "gross_margin", "margin_pct"]


def monthly_cost(fact_production: DataFrame, plants_dim: DataFrame) -> DataFrame:
    """Per month and plant: tons, mean utilisation, variable, fixed and total cost.

    Production is aggregated before the plant join, so the join sees one row
    per plant and month. A part month bears the full fixed cost.
    """
    costs = plants_dim.select("plant", (F.col("cost_energy") + F.col("other_cost")).alias("_unit"),
                              "fixed_monthly_cost")
    monthly = monthly_plant_totals(fact_production).join(costs, "plant", "left")
    variable = F.col("total_production_tons") * F.col("_unit")
    return monthly.select("year_month", "plant", "total_production_tons", "avg_utilisation",
                          variable.alias("variable_cost"), "fixed_monthly_cost",
                          (variable + F.col("fixed_monthly_cost")).alias("total_cost"))


def monthly_revenue(fact_delivery: DataFrame, trucks_dim: DataFrame) -> DataFrame:
    """Billed totals per month, credited to the delivering truck's home plant."""
    home = trucks_dim.select("truck", "plant")
    return (fact_delivery.join(home, "truck", "inner")
            .groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), "plant")
            .agg(F.sum("total_bill").alias("total_revenue")))


def mart_financial(fact_production: DataFrame, fact_delivery: DataFrame, plants_dim: DataFrame,
                   trucks_dim: DataFrame, zero_revenue_margin: float | None = None) -> DataFrame:
    """Monthly profit and loss per plant.

    Revenue joins cost on (month, plant); deliveries of unknown trucks, or of
    plants with no production that month, find no cost row and are dropped.
    ``margin_pct`` is NULL when revenue is 0 unless ``zero_revenue_margin``
    names another value.
    """
    cost = monthly_cost(fact_production, plants_dim)
    revenue = monthly_revenue(fact_delivery, trucks_dim)
    joined = cost.join(revenue, ["year_month", "plant"], "left")
    rev = F.coalesce(F.col("total_revenue"), F.lit(0))
    margin = rev - F.col("total_cost")
    pct = ratio(margin, rev)
    if zero_revenue_margin is not None:
        pct = F.when(rev == 0, F.lit(float(zero_revenue_margin))).otherwise(pct)
    return joined.select(
        "year_month", "plant",
        F.col("total_production_tons").cast("double").alias("total_production_tons"),
        F.col("avg_utilisation").cast("double").alias("avg_utilisation"),
        F.col("variable_cost").cast("double").alias("variable_cost"),
        F.col("fixed_monthly_cost").cast("double").alias("fixed_monthly_cost"),
        F.col("total_cost").cast("double").alias("total_cost"),
        rev.cast("double").alias("total_revenue"),
        margin.cast("double").alias("gross_margin"),
        pct.alias("margin_pct"))


def with_month_start(financial: DataFrame) -> DataFrame:
    """The financial mart with ``date`` = first day of its ``year_month``, for time axes."""
    return financial.withColumn("date", F.to_date(F.concat(F.col("year_month"), F.lit("-01"))))


def financial_totals(financial: DataFrame) -> DataFrame:
    """Network revenue, cost, margin and margin percent (0 when revenue is 0)."""
    sums = financial.agg(F.sum("total_revenue").alias("total_revenue"),
                         F.sum("total_cost").alias("total_cost"))
    margin = F.col("total_revenue") - F.col("total_cost")
    pct = F.when(F.col("total_revenue") == 0, F.lit(0.0)).otherwise(
        ratio(margin, F.col("total_revenue")) * 100)
    return sums.select("total_revenue", "total_cost", margin.alias("gross_margin"),
                       pct.alias("margin_percent"))


def financial_by_month(financial: DataFrame) -> DataFrame:
    """Revenue, cost and gross margin per month across plants."""
    return (financial.groupBy("year_month")
            .agg(F.sum("total_revenue").alias("total_revenue"), F.sum("total_cost").alias("total_cost"),
                 F.sum("gross_margin").alias("gross_margin"))
            .orderBy("year_month"))


def financial_by_plant(financial: DataFrame) -> DataFrame:
    """Per plant over all months, margin percent as a ratio of sums; weakest first."""
    sums = (financial.groupBy("plant")
            .agg(F.sum("total_revenue").alias("total_revenue"), F.sum("total_cost").alias("total_cost"),
                 F.sum("gross_margin").alias("gross_margin")))
    pct = ratio(F.col("gross_margin"), F.col("total_revenue")) * 100
    return (sums.select("plant", "total_revenue", "total_cost", "gross_margin",
                        pct.alias("margin_percent"))
            .orderBy(F.col("margin_percent").asc_nulls_last(), F.col("plant").asc_nulls_last()))


def recent_months(financial: DataFrame, months: int = 3) -> DataFrame:
    """Mart rows of the last ``months`` distinct months present.

    The chosen months come from a top-k of at most ``months`` rows, a proven
    bound, broadcast into a semi-join.
    """
    chosen = (financial.select("year_month").filter(F.col("year_month").isNotNull()).distinct()
              .orderBy(F.col("year_month").desc()).limit(months))
    return (financial.join(F.broadcast(chosen), "year_month", "left_semi")
            .select("year_month", "plant", "total_production_tons", "total_cost", "total_revenue",
                    "gross_margin", "margin_pct"))


def recent_financial_by_month(financial: DataFrame, months: int = 3) -> DataFrame:
    """Revenue, cost, margin and margin ratio per month over the recent months."""
    sums = (recent_months(financial, months).groupBy("year_month")
            .agg(F.sum("total_revenue").alias("total_revenue"), F.sum("total_cost").alias("total_cost"),
                 F.sum("gross_margin").alias("gross_margin")))
    return (sums.withColumn("margin_pct", ratio(F.col("gross_margin"), F.col("total_revenue")))
            .orderBy("year_month"))


def recent_financial_by_plant(financial: DataFrame, months: int = 3) -> DataFrame:
    """Per plant over the recent months: revenue, cost and the mean monthly margin ratio."""
    return (recent_months(financial, months).groupBy("plant")
            .agg(F.sum("total_revenue").alias("total_revenue"), F.sum("total_cost").alias("total_cost"),
                 F.avg("margin_pct").alias("avg_margin_pct")))


def tariff_audit(trucks_dim: DataFrame, factor: float = 1000) -> DataFrame:
    """Full-load delivery cost recomputed from each truck's tariff, against its stated columns."""
    # Types narrow enough that the product keeps every decimal place within 38 digits.
    full_load = F.col("max_capacity_tons") * F.col("variable_rate").cast("decimal(11,6)")
    expected_var = full_load * F.lit(factor).cast("decimal(7,2)")
    expected_total = F.col("flat_delivery_fare") + expected_var
    return trucks_dim.select(
        "truck", "plant", expected_var.cast("double").alias("expected_variable"),
        expected_total.cast("double").alias("expected_total"),
        (F.col("variable_cost_at_max") - expected_var).cast("double").alias("variable_diff"),
        (F.col("total_cost_at_max") - expected_total).cast("double").alias("total_diff"))


def _nonzero(c):
    return c.isNotNull() & (c != 0)


def invoice_audit(deliveries: DataFrame, hospitals_dim: DataFrame, trucks_dim: DataFrame,
                  factor: float = 1000) -> DataFrame:
    """Deliveries whose bill differs from contract price, truck tariff or its own sum."""
    price = hospitals_dim.select("hospital_name", "price_per_ton")
    tariff = trucks_dim.select("truck", "flat_delivery_fare", "variable_rate")
    tons = F.col("refill_tons")
    product_diff = F.col("product_price") - tons * F.col("price_per_ton")
    cost_diff = F.col("delivery_cost") - (F.col("flat_delivery_fare")
                                          + tons * F.lit(str(factor)).cast("decimal(8,2)")
                                          * F.col("variable_rate").cast("decimal(9,6)"))
    total_diff = F.col("total_bill") - (F.col("delivery_cost") + F.col("product_price"))
    rows = (deliveries.join(price, "hospital_name", "left").join(tariff, "truck", "left")
            .select("date", "truck", "hospital_city", "hospital_name", "refill_tons",
                    product_diff.alias("product_diff"), cost_diff.alias("cost_diff"),
                    total_diff.alias("total_diff")))
    flagged = rows.filter(_nonzero(F.col("product_diff")) | _nonzero(F.col("cost_diff"))
                          | _nonzero(F.col("total_diff")))
    return flagged.select("date", "truck", "hospital_city", "hospital_name",
                          *[F.col(c).cast("double").alias(c)
                            for c in ("refill_tons", "product_diff", "cost_diff", "total_diff")])


def _delivery_margin_exact(deliveries: DataFrame, trucks_dim: DataFrame,
                           plants_dim: DataFrame) -> DataFrame:
    home = trucks_dim.select("truck", "plant")
    unit = plants_dim.select("plant", (F.col("cost_energy") + F.col("other_cost")).alias("_unit"))
    production_cost = F.col("refill_tons") * F.col("_unit")
    return (deliveries.join(home, "truck", "left").join(unit, "plant", "left")
            .select("date", "truck", "plant", "hospital_city", "hospital_name", "product_price",
                    production_cost.alias("production_cost"), "delivery_cost",
                    (F.col("product_price") - production_cost - F.col("delivery_cost"))
                    .alias("real_margin")))


def delivery_margin(deliveries: DataFrame, trucks_dim: DataFrame, plants_dim: DataFrame) -> DataFrame:
    """Real margin per delivery: product revenue less production and delivery cost."""
    exact = _delivery_margin_exact(deliveries, trucks_dim, plants_dim)
    money = ["product_price", "production_cost", "delivery_cost", "real_margin"]
    return exact.select(*[F.col(c).cast("double").alias(c) if c in money else F.col(c)
                          for c in exact.columns])


def delivery_margin_by_plant(deliveries: DataFrame, trucks_dim: DataFrame,
                             plants_dim: DataFrame, by: tuple[str, ...] = ("plant",)) -> DataFrame:
    """Real delivery margin summed per home plant (or per truck, hospital, ... via ``by``)."""
    exact = _delivery_margin_exact(deliveries, trucks_dim, plants_dim)
    return (exact.groupBy(*by)
            .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"),
                 F.sum("product_price").cast("double").alias("product_revenue"),
                 F.sum("production_cost").cast("double").alias("production_cost"),
                 F.sum("delivery_cost").cast("double").alias("delivery_cost"),
                 F.sum("real_margin").cast("double").alias("real_margin")))
