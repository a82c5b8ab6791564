"""Data-quality audits. Each returns finding rows; none ever fails a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loxlake.operators.joins import join_null_safe
from loxlake.operators.quantiles import approx_median, exact_median

# Documented key of each feed that has one, on cleaned values.
FEED_KEYS = {
    "plants": ["plant"],
    "hospitals": ["hospital_city", "hospital_name"],
    "trucks": ["truck"],
    "production": ["event_ts", "plant"],
    "deliveries": ["event_ts", "truck", "hospital_city", "hospital_name"],
}


def _key_text(c: str, df: DataFrame) -> Column:
    col = F.col(c)
    if dict(df.dtypes)[c] == "timestamp":
        col = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(col.cast("string"), F.lit(""))


def duplicate_keys(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Key values occurring in two or more rows, rendered as 'a | b' text."""
    text = F.concat_ws(" | ", *[_key_text(c, df) for c in key])
    return (df.groupBy(text.alias("key_value")).agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences"))


def duplicate_keys_all(tables: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_keys`` over every feed with a documented key."""
    return reduce(DataFrame.unionByName,
                  [duplicate_keys(tables[name], key, name) for name, key in FEED_KEYS.items()])


def _reference_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per combination of the reference columns: one map-side-reduced pass per source."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))


def _orphans_from_counts(counts: DataFrame, column: str, master: DataFrame, master_column: str,
                         source: str) -> DataFrame:
    values = (counts.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.sum("_rows").cast("bigint").alias("rows")))
    known = master.select(F.col(master_column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return (values.join(known, "value", "left_anti")
            .select(F.lit(source).alias("source"), F.lit(column).alias("ref_column"), "value", "rows"))


def orphan_rows(df: DataFrame, column: str, master: DataFrame, master_column: str,
                source: str) -> DataFrame:
    """Values of ``column`` missing from the master, with the rows carrying each.

    Rows are counted per value first, so the anti-join sees one row per
    distinct value instead of every reading.
    """
    return _orphans_from_counts(_reference_counts(df, [column]), column, master, master_column, source)


def orphan_rows_all(consumption: DataFrame, deliveries: DataFrame, production: DataFrame,
                    trucks: DataFrame, hospitals_dim: DataFrame, plants_dim: DataFrame,
                    trucks_dim: DataFrame) -> DataFrame:
    """Every reference from facts and trucks to a missing plant, hospital or truck.

    Each source is reduced once to counts per combination of its reference
    columns; every check on that source reads the same reduced rows.
    """
    cons = _reference_counts(consumption, ["hospital_name", "plant"])
    dels = _reference_counts(deliveries, ["hospital_name", "truck"])
    checks = [
        _orphans_from_counts(cons, "hospital_name", hospitals_dim, "hospital_name", "consumption"),
        _orphans_from_counts(dels, "hospital_name", hospitals_dim, "hospital_name", "deliveries"),
        _orphans_from_counts(cons, "plant", plants_dim, "plant", "consumption"),
        orphan_rows(production, "plant", plants_dim, "plant", "production"),
        orphan_rows(trucks, "plant", plants_dim, "plant", "trucks"),
        _orphans_from_counts(dels, "truck", trucks_dim, "truck", "deliveries"),
    ]
    return reduce(DataFrame.unionByName, checks)


def missing_days(fact_consumption: DataFrame) -> DataFrame:
    """Dates with no reading strictly between a hospital's first and last reading.

    Works on distinct (hospital, date) pairs, so each window partition is
    bounded by the calendar; only the gaps themselves are expanded.
    """
    days = (fact_consumption.filter(F.col("hospital_name").isNotNull())
            .select("hospital_name", "date").distinct())
    nxt = F.lead("date").over(Window.partitionBy("hospital_name").orderBy("date"))
    gaps = days.withColumn("_next", nxt).filter(F.datediff(F.col("_next"), F.col("date")) > 1)
    return gaps.select("hospital_name", F.explode(
        F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"))


def _outliers(consumption: DataFrame, medians: DataFrame, ratio: float) -> DataFrame:
    m = medians.select("hospital_name", F.col("median").alias("_median"))
    joined = join_null_safe(consumption, m, ["hospital_name"])
    return (joined.filter(F.col("consumption_tons") < F.lit(str(ratio)).cast("decimal(9,6)") * F.col("_median").cast("decimal(24,8)"))
            .select("date", "hospital_city", "hospital_name", "plant",
                    F.col("consumption_tons").cast("double").alias("consumption_tons"),
                    F.col("_median").cast("double").alias("hospital_median")))


def consumption_outliers(consumption: DataFrame, ratio: float = 0.2) -> DataFrame:
    """Readings under ``ratio`` times their hospital's exact median reading."""
    return _outliers(consumption, exact_median(consumption, ["hospital_name"], "consumption_tons"), ratio)


def consumption_outliers_approx(consumption: DataFrame, ratio: float = 0.2,
                                accuracy: int = 1000) -> DataFrame:
    """As ``consumption_outliers`` against a sketched median (rank error under 1%)."""
    return _outliers(consumption, approx_median(consumption, ["hospital_name"], "consumption_tons",
                                                accuracy), ratio)


def data_quality_summary(findings: dict[str, Column | DataFrame]) -> DataFrame:
    """One row per check with its number of findings.

    ``findings`` maps a check name to either a frame whose rows are the
    findings, or a (frame, column) pair whose column is summed.
    """
    parts = []
    for name, spec in findings.items():
        if isinstance(spec, tuple):
            frame, col = spec
            count = F.coalesce(F.sum(col), F.lit(0))
        else:
            frame, count = spec, F.count(F.lit(1))
        parts.append(frame.agg(count.cast("bigint").alias("findings"))
                     .select(F.lit(name).alias("check_name"), "findings"))
    return reduce(DataFrame.unionByName, parts)


def overloaded_deliveries(deliveries: DataFrame, trucks_dim: DataFrame) -> DataFrame:
    """Deliveries whose refill exceeds the delivering truck's capacity."""
    caps = trucks_dim.select("truck", "max_capacity_tons")
    return (deliveries.join(caps, "truck", "inner")
            .filter(F.col("refill_tons") > F.col("max_capacity_tons"))
            .select("date", "event_ts", "truck", "hospital_city", "hospital_name",
                    F.col("refill_tons").cast("double").alias("refill_tons"),
                    F.col("max_capacity_tons").cast("double").alias("max_capacity_tons"),
                    (F.col("refill_tons") - F.col("max_capacity_tons")).cast("double").alias("excess_tons")))
