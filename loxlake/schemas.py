"""Feed layouts and message structures.

Raw feeds are bound by position: the header row is ignored and these names are
imposed, which also absorbs misspelt headers in the exports.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of each raw feed, in file order.
PLANT_FEED = ["plant", "max_daily_production_tons", "max_lox_storage_capacity_tons",
              "plant_avg_production_efficiency", "plant_avg_storage_efficiency",
              "cost_energy_per_ton", "other_cost_per_ton", "fixed_monthly_cost"]
HOSPITAL_FEED = ["hospital_city", "hospital_name", "storage_max_capacity_tons",
                 "min_to_refill_pct", "price_per_ton"]
TRUCK_FEED = ["truck", "plant", "max_capacity", "flat_delivery_fare",
              "pct_delivery_in_tons", "delivery_in_tons", "total"]
PRODUCTION_FEED = ["date", "plant", "production_tons", "stored_tons", "delivered_tons"]
DELIVERY_FEED = ["date", "truck", "hospital_city", "hospital_name", "refill_tons",
                 "delivery_cost", "product_tot_price", "total_bill", "over_delivery"]
CONSUMPTION_FEED = ["date", "plant", "hospital_city", "hospital_name", "consumption_tons"]

# Logical feed name -> (stored table name, column layout).
FEEDS = {
    "production": ("production_feed", PRODUCTION_FEED),
    "plants": ("plant_feed", PLANT_FEED),
    "deliveries": ("delivery_feed", DELIVERY_FEED),
    "hospitals": ("hospital_feed", HOSPITAL_FEED),
    "consumption": ("consumption_feed", CONSUMPTION_FEED),
    "trucks": ("truck_feed", TRUCK_FEED),
}


def string_schema(columns: list[str]) -> T.StructType:
    """All-string, all-nullable schema for a positional feed."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Message topics and the JSON payload of each.
PRODUCTION_TOPIC = "oxygen.production.readings"
CONSUMPTION_TOPIC = "oxygen.consumption.readings"

PRODUCTION_MESSAGE = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("plant", T.StringType()),
    T.StructField("production_rate_tons_per_min", T.DoubleType()),
    T.StructField("sensor_ok", T.BooleanType()),
])
CONSUMPTION_MESSAGE = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("hospital_name", T.StringType()),
    T.StructField("hospital_city", T.StringType()),
    T.StructField("plant", T.StringType()),
    T.StructField("consumption_tons_per_min", T.DoubleType()),
])

# Envelope of a stored message: the topic record as a broker delivers it.
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Calendar of planned plant shutdowns.
MAINTENANCE_CALENDAR = T.StructType([
    T.StructField("plant", T.StringType(), False),
    T.StructField("last_shutdown", T.DateType(), False),
    T.StructField("duration_days", T.IntegerType(), False),
    T.StructField("interval_years", T.IntegerType(), False),
    T.StructField("zone", T.StringType(), True),
])
