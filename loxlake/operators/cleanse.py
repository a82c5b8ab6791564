"""Silver cleansing: typed, normalised rows from the raw string feeds.

Each ``clean_*`` function is a single projection (plus a filter where a value
is required), so Catalyst fuses parsing, filtering and the scan into one
code-generated stage with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loxlake.functions.parsing import (
    clean_name, day_first_timestamp, locale_number, percent_fraction, strip_blanks,
)

# Columns that tell which load a row came with; Silver and the quarantine keep those that a feed has.
LINEAGE = ["_batch_id", "_ingested_at"]
# Values each timestamped feed needs, in the order a rejected row is blamed.
REQUIRED = {
    "production": ["date"],
    "deliveries": ["date", "refill_tons"],
    "consumption": ["date", "consumption_tons"],
}


def cast_locale_numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace string columns by their locale-number values (decimal(18,6))."""
    return df.withColumns({c: locale_number(c) for c in cols})


def cast_percents(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace percentage strings by fractions ('74,50%' -> 0.745)."""
    return df.withColumns({c: percent_fraction(c) for c in cols})


def cast_dates(df: DataFrame, col: str, ts_col: str = "event_ts") -> DataFrame:
    """Parse a day-first date column into ``ts_col`` and keep its day in ``col``."""
    ts = day_first_timestamp(col)
    return df.withColumns({ts_col: ts, col: F.to_date(ts)})


def normalize_names(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim, squeeze and title-case name columns so that spelling variants join."""
    return df.withColumns({c: clean_name(c) for c in cols})


def require_columns(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with every required column set and the rest."""
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(ok), df.filter(~ok)


def parse_then_filter(raw: DataFrame, required: dict[str, Column], checked: list[str],
                      others: dict[str, Column], order: list[str]) -> DataFrame:
    """Parse the required values once, keep rows where ``checked`` parsed, then the rest.

    A plain ``select(...).filter(...)`` lets the optimizer push the filter
    below the projection, which evaluates the parsing expressions it mentions
    (regexes, timestamp parsing) a second time. The required values are
    therefore emitted once through ``inline``; all other columns stay plain
    projections above the filter, so a report that does not need them never
    parses them.
    """
    tagged = {name: f"_req_{name}" for name in required}
    row = F.struct(*[expr.alias(tagged[name]) for name, expr in required.items()])
    parsed = raw.select("*", F.inline(F.array(row)))
    kept = parsed.filter(reduce(lambda a, b: a & b, [F.col(tagged[c]).isNotNull() for c in checked]))
    return kept.select(*[F.col(tagged[c]).alias(c) if c in tagged else others[c].alias(c) for c in order],
                       *[c for c in LINEAGE if c in raw.columns])


def _production_parts() -> tuple[dict[str, Column], dict[str, Column]]:
    ts = day_first_timestamp("date")
    return ({"date": F.to_date(ts), "event_ts": ts},
            {"plant": clean_name("plant"), "production_tons": locale_number("production_tons"),
             "stored_tons": locale_number("stored_tons"), "delivered_tons": locale_number("delivered_tons")})


def _delivery_parts() -> tuple[dict[str, Column], dict[str, Column]]:
    ts = day_first_timestamp("date")
    return ({"date": F.to_date(ts), "event_ts": ts, "refill_tons": locale_number("refill_tons")},
            {"truck": strip_blanks("truck"), "hospital_city": clean_name("hospital_city"),
             "hospital_name": clean_name("hospital_name"),
             "delivery_cost": locale_number("delivery_cost"),
             "product_price": locale_number("product_tot_price"),
             "total_bill": locale_number("total_bill"), "over_delivery": F.col("over_delivery")})


def _consumption_parts() -> tuple[dict[str, Column], dict[str, Column]]:
    return ({"date": F.to_date(day_first_timestamp("date")),
             "consumption_tons": locale_number("consumption_tons")},
            {"plant": clean_name("plant"), "hospital_city": clean_name("hospital_city"),
             "hospital_name": clean_name("hospital_name")})


# Column order of each timestamped Silver table.
SILVER_ORDER = {
    "production": ["date", "event_ts", "plant", "production_tons", "stored_tons", "delivered_tons"],
    "deliveries": ["date", "event_ts", "truck", "hospital_city", "hospital_name", "refill_tons",
                   "delivery_cost", "product_price", "total_bill", "over_delivery"],
    "consumption": ["date", "plant", "hospital_city", "hospital_name", "consumption_tons"],
}
_PARTS = {"production": _production_parts, "deliveries": _delivery_parts,
          "consumption": _consumption_parts}


def _clean_timestamped(raw: DataFrame, feed: str) -> DataFrame:
    required, others = _PARTS[feed]()
    return parse_then_filter(raw, required, REQUIRED[feed], others, SILVER_ORDER[feed])


def clean_production(raw: DataFrame) -> DataFrame:
    """Typed plant readings; rows whose date does not parse are dropped."""
    return _clean_timestamped(raw, "production")


def clean_plants(raw: DataFrame) -> DataFrame:
    """Typed plant master; every row stays, junk values become NULL."""
    return raw.select(
        clean_name("plant").alias("plant"),
        locale_number("max_daily_production_tons").alias("max_daily_prod"),
        locale_number("max_lox_storage_capacity_tons").alias("max_storage"),
        percent_fraction("plant_avg_production_efficiency").alias("prod_efficiency"),
        percent_fraction("plant_avg_storage_efficiency").alias("storage_efficiency"),
        locale_number("cost_energy_per_ton").alias("cost_energy"),
        locale_number("other_cost_per_ton").alias("other_cost"),
        locale_number("fixed_monthly_cost").alias("fixed_monthly_cost"),
    )


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Typed deliveries; rows without a date or refill tonnage are dropped."""
    return _clean_timestamped(raw, "deliveries")


def clean_hospitals(raw: DataFrame) -> DataFrame:
    """Typed hospital master with the refill threshold as a fraction."""
    return raw.select(
        clean_name("hospital_city").alias("hospital_city"),
        clean_name("hospital_name").alias("hospital_name"),
        locale_number("storage_max_capacity_tons").alias("storage_capacity"),
        percent_fraction("min_to_refill_pct").alias("min_refill_pct"),
        locale_number("price_per_ton").alias("price_per_ton"),
    )


def clean_consumption(raw: DataFrame) -> DataFrame:
    """Typed consumption readings; identical rows are separate readings and stay."""
    return _clean_timestamped(raw, "consumption")


def clean_trucks(raw: DataFrame) -> DataFrame:
    """Typed truck master with the tariff columns; the truck name keeps its case."""
    return raw.select(
        strip_blanks("truck").alias("truck"),
        clean_name("plant").alias("plant"),
        locale_number("max_capacity").alias("max_capacity_tons"),
        locale_number("flat_delivery_fare").alias("flat_delivery_fare"),
        percent_fraction("pct_delivery_in_tons").alias("variable_rate"),
        locale_number("delivery_in_tons").alias("variable_cost_at_max"),
        locale_number("total").alias("total_cost_at_max"),
    )


CLEANERS = {
    "production": clean_production,
    "plants": clean_plants,
    "deliveries": clean_deliveries,
    "hospitals": clean_hospitals,
    "consumption": clean_consumption,
    "trucks": clean_trucks,
}


def blame_column(feed: str) -> Column:
    """First required column that is NULL after parsing, or NULL if none is."""
    checks = [(F.col(f"_typed.{c}").isNull(), c) for c in REQUIRED[feed]]
    expr = None
    for cond, name in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Raw rows of a timestamped feed that Silver drops, with the blamed column.

    The raw strings are kept unchanged next to ``missing_column`` so that a
    rejected export line can be traced and fixed at its source.
    """
    required, others = _PARTS[feed]()
    typed = F.struct(*[expr.alias(name) for name, expr in {**required, **others}.items()])
    tagged = raw.select("*", typed.alias("_typed"))
    return (tagged.select(*raw.columns, F.lit(feed).alias("feed"),
                          blame_column(feed).alias("missing_column"))
            .filter(F.col("missing_column").isNotNull()))


def quarantined_rows(quarantined: DataFrame) -> DataFrame:
    """Rejected rows of all timestamped feeds in one layout, as delivered, with the load they came from.

    ``quarantined`` holds rows of ``quarantine`` for Bronze feeds; columns that a feed lacks are NULL.
    """
    feed = F.col("feed")
    raw_tons = (F.when(feed == "production", F.col("production_tons")).when(feed == "deliveries", F.col("refill_tons"))
                .otherwise(F.col("consumption_tons")))
    return quarantined.select("feed", "missing_column", F.col("date").alias("raw_date"), "plant", "truck", "hospital_city",
                              "hospital_name", raw_tons.alias("raw_tons"), F.col("_batch_id").alias("batch_id"),
                              F.col("_ingested_at").alias("ingested_at"))


def rejected_feed_rows(raw_production: DataFrame, raw_deliveries: DataFrame,
                       raw_consumption: DataFrame) -> DataFrame:
    """Count rows Silver drops, per feed and first missing required column."""
    parts = [quarantine(raw, feed).groupBy("feed", "missing_column")
             .agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"))
             for feed, raw in (("production", raw_production), ("deliveries", raw_deliveries),
                               ("consumption", raw_consumption))]
    return reduce(DataFrame.unionByName, parts)
