"""Nightly refresh: take newly arrived loads into a stored lakehouse instead of replacing it.

Bronze, Silver and the quarantine only grow. Each load lands in a folder of its own, and a log
says which landings are complete, so what a broken run leaves behind is never read. Gold tables
are stored by month: a load rebuilds the months that it has rows for, from Silver, and the tank
levels from its earliest month on, starting with what each tank's earlier months add up to.
Nothing is added onto old results, so a run that broke off can simply be repeated.

The master feeds come whole with every load. If they differ from what Gold was built with, keys
and costs may differ everywhere, and all months are rebuilt.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loxlake.operators import cleanse, finance, risk, star
from loxlake.plans.jobs import QUARANTINE, layer_path, quarantine_frame, silver_frames, silver_frames_schema
from loxlake.schemas import FEEDS
from loxlake.sources.feeds import batch_id_for, stamp_lineage
from loxlake.sources.tables import read_table, write_table

MASTERS = ["plants", "hospitals", "trucks"]
LOG = "_loads"
# One row per month that a load has rows for, and one without a month for each load.
LANDED = "batch_id string, landing string, ingested_at timestamp, month string"
# One row per load that Gold holds, and one without a load for each run that began to build Gold, each with the
# number of the run and a digest of the master feeds it used.
BUILT = "run int, batch_id string, masters string"
# What each tank's ledger adds up to in each month.
TANK_MONTHS = "hospital_name string, hospital_key bigint, net_change decimal(38,6), month_part string"


def _month(column: str = "date"):
    return F.date_format(column, "yyyy-MM")


def _append(rows: DataFrame, path: str, *parts: str) -> None:
    rows.write.mode("append").partitionBy(*parts).parquet(path)


def _replace_months(rows: DataFrame, path: str) -> None:
    """Replace the months that the rows (with ``month_part``) have, and leave the others."""
    (rows.hint("rebalance", "month_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_part").parquet(path))


def _enter(spark: SparkSession, root: str, name: str, kind: str, rows: list[tuple]) -> None:
    """Add rows to a log, all or none."""
    spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}/{name}")


def _land(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str, batch_id: str, ingested_at: datetime) -> None:
    """Add a load to Bronze, Silver and the quarantine, then enter it in the log."""
    landing = uuid.uuid4().hex
    landed = {}
    for name in FEEDS:
        path = layer_path(root, "bronze", name)
        stamped = stamp_lineage(feeds[name], name, batch_id, ingested_at).withColumn("landing_part", F.lit(landing))
        _append(stamped, path, "landing_part")
        landed[name] = spark.read.schema(stamped.schema).parquet(path).filter(F.col("landing_part") == landing)
    months = []
    for name, rows in silver_frames(landed).items():
        if name in MASTERS:
            continue
        path = layer_path(root, "silver", name)
        rows = rows.withColumns({"landing_part": F.lit(landing), "month_part": _month()})
        _append(rows.hint("rebalance", "month_part"), path, "landing_part", "month_part")
        months.append(spark.read.schema(rows.schema).parquet(path).filter(F.col("landing_part") == landing).select("month_part").distinct())
    _append(quarantine_frame(landed).withColumn("landing_part", F.lit(landing)), layer_path(root, "silver", QUARANTINE), "landing_part")
    found = {r[0] for rows in months for r in rows.collect()}
    _enter(spark, root, "landed", LANDED, [(batch_id, landing, ingested_at, month) for month in [None, *sorted(found)]])


def _log(spark: SparkSession, root: str, name: str, kind: str) -> list:
    """A log's rows; they are few, as their number grows with the loads and the calendar only."""
    schema = spark.createDataFrame([], kind).schema
    return read_table(spark, f"{root}/{LOG}", name, missing_ok=True, schema=schema).collect()


class StoredLoads:
    """Silver rows of the complete landings, and the latest master feeds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = _log(spark, self.root, "landed", LANDED)
        self.landings = sorted({r.landing for r in self.log})
        self.shapes = silver_frames_schema(spark)

    def months(self, batches: set[str] | None = None) -> list[str]:
        """Months with rows of the given loads, or of all, in order."""
        return sorted({r.month for r in self.log if r.month and (batches is None or r.batch_id in batches)})

    def silver(self, name: str, months: list[str]) -> DataFrame:
        """Typed rows of a timestamped feed in the given months, from all complete landings."""
        like = self.shapes[name]
        stored = like.withColumns({"landing_part": F.lit(""), "month_part": F.lit("")}).schema
        rows = self.spark.read.schema(stored).parquet(layer_path(self.root, "silver", name))
        return rows.filter(F.col("landing_part").isin(self.landings) & F.col("month_part").isin(months)).select(*like.columns)

    def masters(self) -> dict[str, DataFrame]:
        """The typed master feeds that came with the latest load."""
        last = max(self.log, key=lambda r: (r.ingested_at, r.batch_id)).landing
        feeds = {name: self.spark.read.schema(", ".join(f"{c} string" for c in [*FEEDS[name][1], "landing_part"]))
                 .parquet(layer_path(self.root, "bronze", name)).filter(F.col("landing_part") == last) for name in MASTERS}
        return {name: cleanse.CLEANERS[name](rows) for name, rows in feeds.items()}


def _digest(masters: dict[str, DataFrame]) -> str:
    """Equal for equal master rows in whatever order."""
    parts = [rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first() for rows in masters.values()]
    return str([tuple(map(str, x)) for x in parts])


def _build_gold(spark: SparkSession, root: str, loads: StoredLoads, masters: dict[str, DataFrame], months: list[str]) -> None:
    """Rebuild the given months of every Gold table, and the tank levels from the first of them on."""
    def stored(name: str, like: DataFrame) -> DataFrame:
        rows = spark.read.schema(like.withColumn("month_part", F.lit("")).schema).parquet(layer_path(root, "gold", name))
        return rows.select(*like.columns, "month_part")

    dims = {"dim_plant": star.dim_plant(masters["plants"]), "dim_hospital": star.dim_hospital(masters["hospitals"]),
            "dim_truck": star.dim_truck(masters["trucks"])}
    for name, rows in dims.items():
        write_table(rows, layer_path(root, "gold", name))
        dims[name] = spark.read.schema(rows.schema).parquet(layer_path(root, "gold", name))
    production, deliveries, consumption = (loads.silver(name, months) for name in ("production", "deliveries", "consumption"))
    tables = {
        "dim_date": star.dim_date(production, deliveries, consumption),
        "fact_production": star.fact_production(production, dims["dim_plant"]),
        "fact_delivery": star.fact_delivery(deliveries, dims["dim_hospital"], dims["dim_truck"]),
        "fact_consumption": star.fact_consumption(consumption, dims["dim_hospital"]),
    }
    for name, rows in tables.items():
        _replace_months(rows.withColumn("month_part", _month()), layer_path(root, "gold", name))
    touched = F.col("month_part").isin(months)
    facts = {name: stored(name, rows).filter(touched) for name, rows in tables.items()}
    money = finance.mart_financial(facts["fact_production"], facts["fact_delivery"], dims["dim_plant"], dims["dim_truck"])
    _replace_months(money.withColumn("month_part", F.col("year_month")), layer_path(root, "gold", "mart_financial"))

    later = [x for x in loads.months() if x >= months[0]]
    days = stored("fact_consumption", tables["fact_consumption"]).filter(F.col("month_part").isin(later))
    path = f"{root}/{LOG}/tank_months"
    flow = risk.daily_net_flow(days, loads.silver("deliveries", later), dims["dim_hospital"])
    net = (flow.groupBy("hospital_name", "hospital_key", _month().alias("month_part"))
           .agg(F.sum("net_change").cast("decimal(38,6)").alias("net_change")))
    _replace_months(net, path)
    before = (spark.read.schema(TANK_MONTHS).parquet(path).filter(F.col("month_part") < months[0])
              .groupBy("hospital_name", "hospital_key").agg(F.sum("net_change").alias("net_change")))
    levels = risk.to_mart(risk.classify_risk(risk.running_inventory(flow, before)))
    _replace_months(levels.withColumn("month_part", _month()), layer_path(root, "gold", "mart_dryout_risk"))


def take_in_load(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str, batch_id: str | None = None,
                 ingested_at: datetime | None = None) -> bool:
    """Add one load to the lakehouse at ``root`` and bring every Gold table up to date.

    A load is the rows of the three timestamped feeds that arrived, whatever their dates, and the
    whole master feeds. Identical rows are separate readings, within a load and across loads, but a
    ``batch_id`` that was taken in before changes nothing; the result is then False. One run at a
    time may write to a lakehouse.
    """
    root = root.rstrip("/")
    ingested_at = ingested_at or datetime.now(timezone.utc).replace(tzinfo=None)
    batch_id = batch_id or batch_id_for(ingested_at)
    built = _log(spark, root, "built", BUILT)
    taken_in = {r.batch_id for r in built} - {None}
    if batch_id in taken_in:
        return False
    if batch_id not in {r.batch_id for r in _log(spark, root, "landed", LANDED)}:
        _land(spark, feeds, root, batch_id, ingested_at)
    loads = StoredLoads(spark, root)
    waiting = sorted({r.batch_id for r in loads.log} - taken_in)  # a run that broke off may have left others
    masters = loads.masters()
    digest = _digest(masters)
    run = max((r.run for r in built), default=0) + 1
    done = max((r.run for r in built if r.batch_id), default=None)
    same = done is not None and {r.masters for r in built if r.run >= done} == {digest}
    _enter(spark, root, "built", BUILT, [(run, None, digest)])
    months = loads.months(set(waiting) if same else None)
    if months:
        _build_gold(spark, root, loads, masters, months)
    _enter(spark, root, "built", BUILT, [(run, x, digest) for x in waiting])
    return True


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily tank levels."""
    amounts = {"date": "date", **dict.fromkeys(("hospital_city", "hospital_name", "plant", "risk_level"), "string")}
    kind = ", ".join(f"{c} {amounts.get(c, 'double')}" for c in risk.MART_COLUMNS)
    return spark.read.schema(kind).parquet(layer_path(root, "gold", "mart_dryout_risk")).select(*risk.MART_COLUMNS)
