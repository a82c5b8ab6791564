"""Gold star schema: four dimensions and three facts.

Facts join dimensions with left equi-joins and no strategy hint: the master
tables grow with the network, so Spark broadcasts them only when their
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a shuffle join otherwise; adaptive execution re-plans at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loxlake.functions.calendar import date_key


def collapse_master(master: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of a master table.

    Rows with a NULL key part are left out; among rows sharing a key, exact
    repeats count once and the greatest row wins, comparing the remaining
    columns left to right with NULL least. A grouped ``max`` of a struct does
    this with partial aggregation, so a repeated key never meets in one task
    before it is reduced.
    """
    rest = [c for c in master.columns if c not in keys]
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (master.filter(ok).groupBy(*keys)
            .agg(F.max(F.struct(*rest)).alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]))


# Keys that cut a table into ranges for numbering; each range is ranked by itself.
NUMBERING_CUTS = 200


def number_in_order(df: DataFrame, order_cols: list[str], key_name: str) -> DataFrame:
    """Add ``key_name`` = 0-based position of each row in ascending ``order_cols`` order.

    The order columns must be unique and without NULLs. Some of the keys, drawn by
    their hashes, cut the table into ranges, so keys that begin alike spread
    like any others. Rows are ranked within their range, and the number of
    rows in earlier ranges is added; only those counts meet in one task.
    """
    key = F.struct(*order_cols)
    drawn = df.select(key.alias("_key")).orderBy(F.xxhash64("_key"), "_key").limit(NUMBERING_CUTS)
    cuts = drawn.agg(F.collect_list("_key")).scalar()
    # Sorted in among the cuts, a key's place tells how many of them come before it.
    rows = df.withColumn("_range", F.array_position(F.sort_array(F.array_append(cuts, key)), key))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
               .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*[F.col(c).asc() for c in order_cols])) - 1
    return (rows.withColumn("_rank", rank).join(offsets, "_range")
            .select((F.col("_offset") + F.col("_rank")).cast("bigint").alias(key_name), *df.columns))


def keyed_dimension(master: DataFrame, natural_key: list[str], key_name: str) -> DataFrame:
    """Collapse a master table and number its rows from 0 in natural-key order.

    Strings order by Unicode code point (Spark compares UTF-8 bytes).
    """
    return number_in_order(collapse_master(master, natural_key), natural_key, key_name)


def dim_plant(plants: DataFrame) -> DataFrame:
    """Plant dimension from the cleaned plant master."""
    return keyed_dimension(plants, ["plant"], "plant_key")


def dim_hospital(hospitals: DataFrame) -> DataFrame:
    """Hospital dimension keyed by city and name."""
    return keyed_dimension(hospitals, ["hospital_city", "hospital_name"], "hospital_key")


def dim_truck(trucks: DataFrame) -> DataFrame:
    """Truck dimension; truck names compare as written."""
    return keyed_dimension(trucks, ["truck"], "truck_key")


def dim_date(production: DataFrame, deliveries: DataFrame, consumption: DataFrame) -> DataFrame:
    """Every date observed in the three timestamped feeds, with calendar parts.

    Each input is reduced to its distinct dates before the union, so the
    shuffle carries one row per date and feed rather than every reading.
    """
    dates = (production.select("date").distinct()
             .unionByName(deliveries.select("date").distinct())
             .unionByName(consumption.select("date").distinct())
             .filter(F.col("date").isNotNull()).distinct())
    d = F.col("date")
    return dates.select(
        d, date_key(d).alias("date_key"), F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week"), F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.date_format(d, "MMMM").alias("month_name"))


def fact_production(production: DataFrame, plants_dim: DataFrame,
                    nominal_tons: float = 4) -> DataFrame:
    """Production readings with plant and date keys and nominal utilisation."""
    keys = plants_dim.select("plant", "plant_key")
    return (production.join(keys, "plant", "left")
            .select(date_key("date").alias("date_key"), "plant_key", "date", "plant",
                    "production_tons", "stored_tons", "delivered_tons",
                    (F.col("production_tons").cast("double") / F.lit(float(nominal_tons)))
                    .alias("utilisation_pct")))


def fact_delivery(deliveries: DataFrame, hospitals_dim: DataFrame,
                  trucks_dim: DataFrame) -> DataFrame:
    """Deliveries with hospital, truck and date keys and the invoice residual.

    Hospitals match by name alone, so a name listed under several cities
    repeats the delivery once per match.
    """
    hk = hospitals_dim.select("hospital_name", "hospital_key")
    tk = trucks_dim.select("truck", "truck_key")
    margin = (F.col("total_bill") - F.col("delivery_cost") - F.col("product_price"))
    return (deliveries.join(hk, "hospital_name", "left").join(tk, "truck", "left")
            .select(date_key("date").alias("date_key"), "hospital_key", "truck_key", "date",
                    "hospital_city", "hospital_name", "truck", "refill_tons", "delivery_cost",
                    "product_price", "total_bill", margin.cast("decimal(18,6)").alias("margin"),
                    "over_delivery"))


def daily_consumption(consumption: DataFrame) -> DataFrame:
    """Exact total of readings per date, plant, city and hospital.

    Aggregating before any join is what keeps a hospital that sends a third of
    all readings from overloading one task: map-side partial sums leave at most
    one row per key and input partition.
    """
    return (consumption.groupBy("date", "plant", "hospital_city", "hospital_name")
            .agg(F.sum("consumption_tons").alias("daily_consumption_tons")))


def fact_consumption(consumption: DataFrame, hospitals_dim: DataFrame) -> DataFrame:
    """Daily consumption per hospital with hospital and date keys."""
    hk = hospitals_dim.select("hospital_name", "hospital_key")
    return (daily_consumption(consumption).join(hk, "hospital_name", "left")
            .select(date_key("date").alias("date_key"), "hospital_key", "date", "plant",
                    "hospital_city", "hospital_name", "daily_consumption_tons"))


def hospital_demand(consumption: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Daily totals per hospital name as ``fact_consumption`` adds up to, without its keys.

    A name listed under several cities counts once for each of them, as its
    fact rows repeat; counting its cities spares the join of those rows.
    """
    cities = (collapse_master(hospitals.select("hospital_city", "hospital_name", F.lit(1).alias("_one")),
                              ["hospital_city", "hospital_name"])
              .groupBy("hospital_name").agg(F.count(F.lit(1)).cast("decimal(9,0)").alias("_times")))
    daily = (consumption.groupBy("hospital_name", "date")
             .agg(F.sum("consumption_tons").cast("decimal(28,6)").alias("_tons")))
    tons = F.col("_tons") * F.coalesce("_times", F.lit(1).cast("decimal(9,0)"))
    return daily.join(cities, "hospital_name", "left").select("hospital_name", "date", tons.alias("daily_consumption_tons"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column, for filter choices."""
    return df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col)
