"""Batch jobs: land raw feeds (Bronze), cleanse them (Silver), model them (Gold).

Each layer is replaced as a whole and read back by the next, so a rerun with
the same inputs rewrites every table with the same rows, and dimension keys
are frozen once written. Row counts come from the written tables, which
Parquet answers from file footers.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.operators import cleanse, finance, risk, star
from loxlake.schemas import FEEDS
from loxlake.sources.feeds import batch_id_for, stamp_lineage
from loxlake.sources.tables import read_back, table_counts, write_table

log = logging.getLogger("loxlake")

# Partition column of each partitioned Silver table.
SILVER_PARTITIONS = {"production": ["plant"], "deliveries": ["hospital_city"],
                     "consumption": ["hospital_city"]}
# Partition column of each partitioned Gold table.
GOLD_PARTITIONS = {"fact_production": ["plant"], "fact_delivery": ["hospital_city"],
                   "fact_consumption": ["hospital_city"], "mart_dryout_risk": ["hospital_city"]}
QUARANTINE = "_quarantine"
# Raw column layout of each feed, by logical name.
FEEDS_ORDER = {name: cols for name, (_, cols) in FEEDS.items()}


def layer_path(root: str, layer: str, name: str) -> str:
    """Folder of one table in a lakehouse written by ``refresh_lakehouse``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _write_all(spark: SparkSession, frames: dict[str, DataFrame], root: str,
               partitions: dict[str, list[str]]) -> dict[str, DataFrame]:
    written = {}
    for name, df in frames.items():
        write_table(df, _path(root, name), partitions.get(name, ()))
        written[name] = read_back(spark, _path(root, name), df)
    return written


def ingest_bronze_feeds(spark: SparkSession, feeds: dict[str, DataFrame], bronze_root: str,
                        batch_id: str | None = None,
                        ingested_at: datetime | None = None) -> DataFrame:
    """Land the six raw feeds unchanged with lineage columns; rows landed per table."""
    ingested_at = ingested_at or datetime.now(timezone.utc).replace(tzinfo=None)
    batch_id = batch_id or batch_id_for(ingested_at)
    stamped = {name: stamp_lineage(feeds[name], name, batch_id, ingested_at) for name in FEEDS}
    return table_counts(_write_all(spark, stamped, bronze_root, {}))


def silver_frames(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six Silver tables as lazy frames over raw or Bronze feeds."""
    return {name: cleanse.CLEANERS[name](raw[name]) for name in FEEDS}


def quarantine_frame(raw: dict[str, DataFrame]) -> DataFrame:
    """Rejected raw rows of the three timestamped feeds, with feed, blamed column and, from Bronze, their load."""
    parts = [cleanse.quarantine(raw[feed].select(*FEEDS[feed][1], *[c for c in cleanse.LINEAGE if c in raw[feed].columns]), feed)
             for feed in cleanse.REQUIRED]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def build_silver_layer(spark: SparkSession, raw: dict[str, DataFrame], silver_root: str) -> DataFrame:
    """Write the six Silver tables and the quarantine; rows written per Silver table."""
    written = _write_all(spark, silver_frames(raw), silver_root, SILVER_PARTITIONS)
    write_table(quarantine_frame(raw), _path(silver_root, QUARANTINE), ["feed"])
    return table_counts(written)


def trace_rejected_rows(spark: SparkSession, feeds: dict[str, DataFrame], root: str, batch_id: str | None = None,
                        ingested_at: datetime | None = None) -> DataFrame:
    """Land the feeds, build Silver, and list what it rejected, with raw values and load."""
    ingest_bronze_feeds(spark, feeds, _path(root, "bronze"), batch_id, ingested_at)
    landed = {name: spark.read.parquet(layer_path(root, "bronze", name)) for name in FEEDS}
    build_silver_layer(spark, landed, _path(root, "silver"))
    return cleanse.quarantined_rows(read_back(spark, layer_path(root, "silver", QUARANTINE), quarantine_frame(landed)))


def read_silver(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    """Scan the Silver tables written by ``build_silver_layer``, columns in Silver order."""
    return {name: read_back(spark, _path(silver_root, name), like)
            for name, like in silver_frames_schema(spark).items()}


def silver_frames_schema(spark: SparkSession) -> dict[str, DataFrame]:
    """Empty frames with each Silver table's columns, for column order."""
    from loxlake.schemas import string_schema
    empty = {name: spark.createDataFrame([], string_schema(cols)) for name, (_, cols) in FEEDS.items()}
    return silver_frames(empty)


def gold_frames(silver: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Facts and marts from Silver and the stored dimensions."""
    fact_production = star.fact_production(silver["production"], dims["dim_plant"])
    fact_delivery = star.fact_delivery(silver["deliveries"], dims["dim_hospital"], dims["dim_truck"])
    fact_consumption = star.fact_consumption(silver["consumption"], dims["dim_hospital"])
    return {"fact_production": fact_production, "fact_delivery": fact_delivery,
            "fact_consumption": fact_consumption}


def build_gold_layer(spark: SparkSession, silver: dict[str, DataFrame], gold_root: str) -> DataFrame:
    """Write four dimensions, three facts and two marts; rows written per Gold table.

    Dimensions are written first and read back, so facts carry the stored
    keys; the marts then read the stored facts.
    """
    dims = _write_all(spark, {
        "dim_date": star.dim_date(silver["production"], silver["deliveries"], silver["consumption"]),
        "dim_plant": star.dim_plant(silver["plants"]),
        "dim_hospital": star.dim_hospital(silver["hospitals"]),
        "dim_truck": star.dim_truck(silver["trucks"]),
    }, gold_root, GOLD_PARTITIONS)
    facts = _write_all(spark, gold_frames(silver, dims), gold_root, GOLD_PARTITIONS)
    marts = _write_all(spark, {
        "mart_dryout_risk": risk.mart_dryout_risk(facts["fact_consumption"], silver["deliveries"],
                                                  dims["dim_hospital"]),
        "mart_financial": finance.mart_financial(facts["fact_production"], facts["fact_delivery"],
                                                 dims["dim_plant"], dims["dim_truck"]),
    }, gold_root, GOLD_PARTITIONS)
    critical = marts["mart_dryout_risk"].filter(F.col("risk_level") == "CRITICAL").count()
    log.info("mart_dryout_risk: %d CRITICAL hospital-days", critical)
    return table_counts({**dims, **facts, **marts})


def refresh_lakehouse(spark: SparkSession, feeds: dict[str, DataFrame], root: str,
                      batch_id: str | None = None, ingested_at: datetime | None = None) -> DataFrame:
    """Full refresh: raw feeds -> Bronze -> Silver -> Gold, one batch id for the run.

    Returns the load audit of all 21 tables (layer, table_name, row_count).
    """
    ingested_at = ingested_at or datetime.now(timezone.utc).replace(tzinfo=None)
    batch_id = batch_id or batch_id_for(ingested_at)
    bronze_root, silver_root, gold_root = (_path(root, layer) for layer in ("bronze", "silver", "gold"))
    bronze = ingest_bronze_feeds(spark, feeds, bronze_root, batch_id, ingested_at)
    landed = {name: spark.read.parquet(_path(bronze_root, name)) for name in FEEDS}
    silver = build_silver_layer(spark, landed, silver_root)
    gold = build_gold_layer(spark, read_silver(spark, silver_root), gold_root)
    return (bronze.select(F.lit("bronze").alias("layer"), "table_name", "row_count")
            .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"))
            .unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")))
