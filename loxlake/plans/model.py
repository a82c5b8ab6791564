"""Lazily derived Silver and Gold frames for one set of raw feeds.

``SupplyModel`` wires the operators together the way the batch refresh does,
but without writing anything: each property is a lazy ``DataFrame``, so a
report built on it is one Catalyst plan from the raw scans to its result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loxlake.operators import cleanse, risk, star
from loxlake.session import use_job_settings
from loxlake.sources.feeds import read_calendar, read_feeds
from loxlake.sources.tables import read_back, write_table
from loxlake.sources.telemetry import read_messages


class SupplyModel:
    """Silver and Gold views over six raw feeds (plus calendar and messages)."""

    def __init__(self, spark: SparkSession, feeds: Mapping[str, DataFrame],
                 calendar_path: str | None = None, messages_path: str | None = None):
        self.spark = spark
        self.raw = feeds
        self.calendar_path = calendar_path
        self.messages_path = messages_path

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "SupplyModel":
        """Feeds stored as ``<feed>.parquet`` in one folder, with the calendar and messages."""
        use_job_settings(spark)
        folder = folder.rstrip("/")
        return cls(spark, read_feeds(spark, folder),
                   calendar_path=f"{folder}/maintenance_calendar.parquet",
                   messages_path=f"{folder}/sensor_messages.parquet")

    # Silver
    @cached_property
    def production(self) -> DataFrame:
        return cleanse.clean_production(self.raw["production"])

    @cached_property
    def plants(self) -> DataFrame:
        return cleanse.clean_plants(self.raw["plants"])

    @cached_property
    def deliveries(self) -> DataFrame:
        return cleanse.clean_deliveries(self.raw["deliveries"])

    @cached_property
    def hospitals(self) -> DataFrame:
        return cleanse.clean_hospitals(self.raw["hospitals"])

    @cached_property
    def consumption(self) -> DataFrame:
        return cleanse.clean_consumption(self.raw["consumption"])

    @cached_property
    def trucks(self) -> DataFrame:
        return cleanse.clean_trucks(self.raw["trucks"])

    @property
    def silver(self) -> dict[str, DataFrame]:
        return {"production": self.production, "plants": self.plants,
                "deliveries": self.deliveries, "hospitals": self.hospitals,
                "consumption": self.consumption, "trucks": self.trucks}

    def keep_silver(self, folder: str) -> "SupplyModel":
        """Store the timestamped Silver tables in a new folder and read them there from now on.

        This is for reports that scan them several times: parsing the raw text costs more than all else.
        """
        for name in cleanse.REQUIRED:
            rows = getattr(self, name)
            write_table(rows, f"{folder}/{name}")
            setattr(self, name, read_back(self.spark, f"{folder}/{name}", rows))
        return self

    # Gold
    @cached_property
    def dim_plant(self) -> DataFrame:
        return star.dim_plant(self.plants)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return star.dim_hospital(self.hospitals)

    @cached_property
    def dim_truck(self) -> DataFrame:
        return star.dim_truck(self.trucks)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.production, self.deliveries, self.consumption)

    @cached_property
    def fact_production(self) -> DataFrame:
        return star.fact_production(self.production, self.dim_plant)

    @cached_property
    def fact_delivery(self) -> DataFrame:
        return star.fact_delivery(self.deliveries, self.dim_hospital, self.dim_truck)

    @cached_property
    def fact_consumption(self) -> DataFrame:
        return star.fact_consumption(self.consumption, self.dim_hospital)

    @cached_property
    def ledger(self) -> DataFrame:
        return risk.tank_ledger(star.daily_consumption(self.consumption), self.deliveries, self.dim_hospital)

    @cached_property
    def demand(self) -> DataFrame:
        return star.hospital_demand(self.consumption, self.hospitals)

    @cached_property
    def risk(self) -> DataFrame:
        return risk.to_mart(self.ledger)

    @cached_property
    def snapshot(self) -> DataFrame:
        return risk.latest_snapshot(self.risk)

    @cached_property
    def calendar(self) -> DataFrame:
        if self.calendar_path is None:
            raise ValueError("this model was built without a maintenance calendar")
        return read_calendar(self.spark, self.calendar_path)

    def messages(self, streaming: bool = False) -> DataFrame:
        if self.messages_path is None:
            raise ValueError("this model was built without a message table")
        return read_messages(self.spark, self.messages_path, streaming=streaming)


class StoredModel(SupplyModel):
    """The same views over a refreshed lakehouse: stored Silver and Gold tables.

    Reports then scan typed, partitioned Parquet instead of re-parsing raw
    text, and dimension keys are the stored ones. Each table is read with the
    schema its operator produces, so partition values are never re-typed by
    inference.
    """

    def __init__(self, spark: SparkSession, root: str, calendar_path: str | None = None,
                 messages_path: str | None = None):
        from loxlake.plans.jobs import FEEDS_ORDER, layer_path
        self.root = root.rstrip("/")
        self._layer_path = layer_path
        bronze = {name: spark.read.parquet(layer_path(self.root, "bronze", name)).select(*cols)
                  for name, cols in FEEDS_ORDER.items()}
        super().__init__(spark, bronze, calendar_path, messages_path)
        self._shapes = SupplyModel(spark, _empty_feeds(spark))

    def keep_silver(self, folder: str) -> "SupplyModel":
        """Nothing to do: these tables are stored."""
        return self

    def _stored(self, layer: str, name: str, like: DataFrame) -> DataFrame:
        path = self._layer_path(self.root, layer, name)
        return self.spark.read.schema(like.schema).parquet(path).select(*like.columns)

    @cached_property
    def production(self) -> DataFrame:
        return self._stored("silver", "production", self._shapes.production)

    @cached_property
    def plants(self) -> DataFrame:
        return self._stored("silver", "plants", self._shapes.plants)

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._stored("silver", "deliveries", self._shapes.deliveries)

    @cached_property
    def hospitals(self) -> DataFrame:
        return self._stored("silver", "hospitals", self._shapes.hospitals)

    @cached_property
    def consumption(self) -> DataFrame:
        return self._stored("silver", "consumption", self._shapes.consumption)

    @cached_property
    def trucks(self) -> DataFrame:
        return self._stored("silver", "trucks", self._shapes.trucks)

    @cached_property
    def dim_plant(self) -> DataFrame:
        return self._stored("gold", "dim_plant", self._shapes.dim_plant)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return self._stored("gold", "dim_hospital", self._shapes.dim_hospital)

    @cached_property
    def dim_truck(self) -> DataFrame:
        return self._stored("gold", "dim_truck", self._shapes.dim_truck)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored("gold", "dim_date", self._shapes.dim_date)

    @cached_property
    def fact_production(self) -> DataFrame:
        return self._stored("gold", "fact_production", self._shapes.fact_production)

    @cached_property
    def fact_delivery(self) -> DataFrame:
        return self._stored("gold", "fact_delivery", self._shapes.fact_delivery)

    @cached_property
    def fact_consumption(self) -> DataFrame:
        return self._stored("gold", "fact_consumption", self._shapes.fact_consumption)

    @cached_property
    def risk(self) -> DataFrame:
        return self._stored("gold", "mart_dryout_risk", self._shapes.risk)


def _empty_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    from loxlake.schemas import FEEDS, string_schema
    return {name: spark.createDataFrame([], string_schema(cols)) for name, (_, cols) in FEEDS.items()}
