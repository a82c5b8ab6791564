"""Batch refresh into a fresh folder: tables written, counts, rerun stability."""

import os

from pyspark.sql import functions as F

from loxlake.plans import jobs
from loxlake.plans.model import SupplyModel
from loxlake.session import use_job_settings
from loxlake.sources.feeds import read_feeds
from loxlake.sources.tables import write_table
from tests.conftest import data_dir


def test_refresh_writes_every_table_and_reruns_identically(spark, scratch):
    folder = os.path.join(data_dir(), "odd")
    feeds = read_feeds(spark, folder)
    first = {(r["layer"], r["table_name"]): r["row_count"]
             for r in jobs.refresh_lakehouse(spark, feeds, scratch).collect()}
    assert len(first) == 21
    m = SupplyModel.from_folder(spark, folder)
    for name, df in m.silver.items():
        assert first[("silver", name)] == df.count()
        assert first[("bronze", name)] == feeds[name].count()
    assert first[("gold", "mart_dryout_risk")] == m.risk.count()
    quarantined = spark.read.parquet(os.path.join(scratch, "silver", "_quarantine"))
    for feed in ("production", "deliveries", "consumption"):
        assert (quarantined.filter(F.col("feed") == feed).count() + first[("silver", feed)]
                == first[("bronze", feed)])
    bronze = spark.read.parquet(os.path.join(scratch, "bronze", "consumption"))
    assert bronze.select("_batch_id").distinct().count() == 1
    again = {(r["layer"], r["table_name"]): r["row_count"]
             for r in jobs.refresh_lakehouse(spark, feeds, scratch).collect()}
    assert again == first
    stored = spark.read.parquet(os.path.join(scratch, "gold", "mart_dryout_risk"))
    assert stored.select(*m.risk.columns).exceptAll(m.risk).count() == 0


def test_reports_over_stored_lakehouse_match_reports_over_feeds(spark, scratch):
    from loxlake.operators import finance, risk
    from loxlake.plans.model import StoredModel
    from tests.compare import normalise, same_rows
    folder = os.path.join(data_dir(), "odd")
    jobs.refresh_lakehouse(spark, read_feeds(spark, folder), scratch)
    live, stored = SupplyModel.from_folder(spark, folder), StoredModel(spark, scratch)

    def same(a, b):
        assert a.columns == b.columns
        assert same_rows(normalise([tuple(r) for r in a.collect()]), normalise([tuple(r) for r in b.collect()]))

    same(risk.critical_alerts(live.snapshot), risk.critical_alerts(stored.snapshot))
    same(risk.refill_triggers(live.ledger), risk.refill_triggers(stored.ledger))
    same(finance.mart_financial(live.fact_production, live.fact_delivery, live.dim_plant, live.dim_truck),
         finance.mart_financial(stored.fact_production, stored.fact_delivery, stored.dim_plant,
                                stored.dim_truck))
    same(live.consumption, stored.consumption)


def test_rejected_rows_keep_their_text_and_load(spark, scratch):
    import datetime as dt
    from tests.helpers import raw_feeds
    feeds = raw_feeds(spark, production=[(" 31/02/2024 10:00", " norte ", "1", "2", ""), ("01/01/2024 10:00", "Norte", "1", "2", None)],
                      deliveries=[("01/01/2024 10:00", "T", "A", None, "n/a", "1", "1", "2", "")] * 2, consumption=[("", "P", "A", "H", "")])
    found = jobs.trace_rejected_rows(spark, feeds, scratch, "b7", dt.datetime(2025, 1, 1)).collect()
    load = ("b7", dt.datetime(2025, 1, 1))
    assert sorted(map(tuple, found), key=str) == sorted([
        ("production", "date", " 31/02/2024 10:00", " norte ", None, None, None, "1", *load),
        *[("deliveries", "refill_tons", "01/01/2024 10:00", None, "T", "A", None, "n/a", *load)] * 2,
        ("consumption", "date", "", "P", None, "A", "H", "", *load)], key=str)
    kept = {name: [r[0] for r in spark.read.schema("_batch_id string").parquet(f"{scratch}/silver/{name}").collect()]
            for name in ("production", "deliveries", "consumption")}
    assert kept == {"production": ["b7"], "deliveries": [], "consumption": []}


def test_rows_of_one_city_are_written_by_several_tasks(spark, scratch):
    use_job_settings(spark)
    rows = spark.range(0, 1_500_000, 1, 8).select(F.lit("Olalal").alias("hospital_city"), F.xxhash64("id").cast("string").alias("text"))
    write_table(rows, f"{scratch}/table", ["hospital_city"])
    files = spark.read.parquet(f"{scratch}/table").inputFiles()
    assert len(files) >= 3


def test_rows_of_one_city_from_one_task_are_written_by_several(spark, scratch):
    use_job_settings(spark)
    rows = spark.range(0, 1_500_000, 1, 1).select(F.lit("Olalal").alias("hospital_city"), F.xxhash64("id").cast("string").alias("text"))
    write_table(rows, f"{scratch}/table", ["hospital_city"])
    stored = spark.read.parquet(f"{scratch}/table")
    assert len(stored.inputFiles()) >= 3
    assert stored.columns == ["hospital_city", "text", "hospital_city_part"]
    assert stored.select("text").distinct().count() == stored.count() == 1_500_000


def test_landed_files_hold_a_bounded_number_of_rows(spark, scratch):
    write_table(spark.range(0, 2_500_000, 1, 1).select(F.lit("01/01/2024").alias("date")), f"{scratch}/table")
    sizes = spark.read.parquet(f"{scratch}/table").groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [500_000, 1_000_000, 1_000_000]
