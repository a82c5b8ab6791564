"""Loads taken in one by one, in any order and split, against one build over all rows."""

import datetime as dt
import random

import pytest

from loxlake.operators import finance
from loxlake.plans import increments
from loxlake.plans.jobs import layer_path
from loxlake.plans.model import SupplyModel
from tests.helpers import raw_feeds

HOSPITALS = [("A", "H", "10", "20%", "100"), ("B", "H", "50", "20%", "100"), ("A", "G", "8", "30%", "90")]
PLANTS = [("P", "5", "60", "80%", "90%", "10", "2", "1.000")]
TRUCKS = [("T", "P", "22", "500", "50%", "11000", "11500")]


def _rows():
    """Made-up readings and deliveries of four months, some of them repeated or unusable."""
    rng = random.Random(4)
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).strftime("%d/%m/%Y") for i in range(0, 120, 3)]
    use = [(day, "P", "A", rng.choice("HG"), f"{rng.random():.3f}".replace(".", ",")) for day in days for _ in range(3)]
    use += [use[0], use[0], ("31/02/2024", "P", "A", "H", "1"), (days[0], "P", "A", "H", "n/a")]
    drops = [(f"{day} 10:00", "T", "A", rng.choice("HG"), "2", "1", "1", "2", None) for day in rng.sample(days, 12)]
    made = [(f"{day} 09:00", "P", "4", "30", None) for day in days]
    return {"consumption": use, "deliveries": drops, "production": made}


def _feeds(spark, rows, hospitals=HOSPITALS):
    return raw_feeds(spark, hospitals=hospitals, plants=PLANTS, trucks=TRUCKS, **rows)


def _assert_equal_to_one_build(spark, root, rows, hospitals=HOSPITALS, only=None):
    m = SupplyModel(spark, _feeds(spark, rows, hospitals))
    expected = {"dim_date": m.dim_date, "dim_hospital": m.dim_hospital, "fact_production": m.fact_production,
                "fact_delivery": m.fact_delivery, "fact_consumption": m.fact_consumption, "mart_dryout_risk": m.risk,
                "mart_financial": finance.mart_financial(m.fact_production, m.fact_delivery, m.dim_plant, m.dim_truck)}
    for name, whole in expected.items():
        if only and name not in only:
            continue
        stored = spark.read.schema(whole.schema).parquet(layer_path(root, "gold", name)).select(*whole.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, whole.collect())), name


def test_loads_in_any_order_equal_one_build(spark, scratch):
    rows = _rows()
    rng = random.Random(5)
    loads = [{name: [] for name in rows} for _ in range(3)]
    for name, found in rows.items():
        for row in found:
            loads[rng.randrange(3) if name == "consumption" else rng.choice([0, 2])][name].append(row)
    taken = [increments.take_in_load(spark, _feeds(spark, loads[i]), scratch, f"b{i}", dt.datetime(2025, 1, 1 + i)) for i in (2, 0, 0, 1)]
    assert taken == [True, True, False, True]
    _assert_equal_to_one_build(spark, scratch, rows)
    lost = spark.read.parquet(f"{scratch}/silver/_quarantine")
    assert sorted((r.feed, r.missing_column) for r in lost.collect()) == [("consumption", "consumption_tons"), ("consumption", "date")]
    assert {r._batch_id for r in lost.collect()} <= {"b0", "b1", "b2"}


def test_a_broken_run_and_new_masters(spark, scratch, monkeypatch):
    rows = _rows()
    first = {name: found[::2] for name, found in rows.items()}
    second = {name: found[1::2] for name, found in rows.items()}

    def fail(*args):
        raise RuntimeError("lost")

    build = increments._build_gold
    monkeypatch.setattr(increments, "_build_gold", fail)
    with pytest.raises(RuntimeError):
        increments.take_in_load(spark, _feeds(spark, first), scratch, "one", dt.datetime(2025, 1, 1))
    monkeypatch.setattr(increments, "_build_gold", build)
    hospitals = [("A", "Aa", "5", "20%", "1"), *HOSPITALS]  # comes first, so every key moves
    late = {name: [x for x in found if "/04/" in x[0]] for name, found in second.items()}
    rest = {name: [x for x in found if "/04/" not in x[0]] for name, found in second.items()}
    assert increments.take_in_load(spark, _feeds(spark, rest), scratch, "two", dt.datetime(2025, 1, 2))
    _assert_equal_to_one_build(spark, scratch, {name: first[name] + rest[name] for name in rows}, only=["mart_dryout_risk"])
    assert increments.take_in_load(spark, _feeds(spark, late, hospitals), scratch, "three", dt.datetime(2025, 1, 3))
    _assert_equal_to_one_build(spark, scratch, rows, hospitals)
