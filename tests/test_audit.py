"""Audits against brute-force versions on small rows that include odd ones."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest

from loxlake.operators import audit
from loxlake.operators.quantiles import approx_median, exact_median


def _readings(n_hot=3000, seed=11):
    rnd = random.Random(seed)
    rows = [("Hot", Decimal(rnd.randrange(1, 5000)) / 1000) for _ in range(n_hot)]
    rows += [("Cold", Decimal(rnd.randrange(1, 50)) / 100) for _ in range(7)]
    rows += [("Even", Decimal(v)) for v in ("1", "2", "3", "10")]
    rows += [(None, Decimal("0.5")), (None, Decimal("0.7")), ("One", Decimal("4"))]
    return rows


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_exact_median_matches_statistics(spark, accuracy):
    rows = _readings()
    df = spark.createDataFrame(rows, "hospital_name string, consumption_tons decimal(18,6)")
    got = {r["hospital_name"]: float(r["median"])
           for r in exact_median(df, ["hospital_name"], "consumption_tons", accuracy).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(float(v))
    assert got == {k: pytest.approx(statistics.median(v)) for k, v in groups.items()}


def test_approx_median_rank_within_one_percent(spark):
    rows = _readings(20000)
    df = spark.createDataFrame(rows, "hospital_name string, consumption_tons decimal(18,6)")
    got = {r["hospital_name"]: float(r["median"])
           for r in approx_median(df, ["hospital_name"], "consumption_tons").collect()}
    hot = sorted(float(v) for k, v in rows if k == "Hot")
    rank_lo = sum(1 for v in hot if v < got["Hot"])
    rank_hi = sum(1 for v in hot if v <= got["Hot"])
    middle = len(hot) / 2
    assert rank_lo - 0.01 * len(hot) <= middle <= rank_hi + 0.01 * len(hot)


def test_missing_days_brute_force(spark):
    d = dt.date(2024, 1, 1)
    present = {"A": [0, 1, 4, 5, 9], "B": [3], "C": [2, 3], None: [0, 5]}
    rows = [(d + dt.timedelta(days=x), h) for h, xs in present.items() for x in xs for _ in range(2)]
    fact = spark.createDataFrame(rows, "date date, hospital_name string")
    got = sorted((r["hospital_name"], r["date"]) for r in audit.missing_days(fact).collect())
    want = sorted((h, d + dt.timedelta(days=x)) for h, xs in present.items() if h is not None
                  for x in range(min(xs) + 1, max(xs)) if x not in xs)
    assert got == want


def test_duplicate_keys_render_nulls_and_timestamps(spark):
    ts = dt.datetime(2024, 1, 1, 9, 5)
    rows = [(ts, "P"), (ts, "P"), (ts, None), (ts, None), (None, "Q")]
    df = spark.createDataFrame(rows, "event_ts timestamp, plant string")
    got = {r["key_value"]: r["occurrences"] for r in audit.duplicate_keys(df, ["event_ts", "plant"], "production").collect()}
    assert got == {"2024-01-01 09:05:00 | P": 2, "2024-01-01 09:05:00 | ": 2}


def test_orphans_count_rows(spark):
    facts = spark.createDataFrame([("A",), ("B",), ("B",), (None,)], "hospital_name string")
    master = spark.createDataFrame([("A",)], "hospital_name string")
    got = [tuple(r) for r in audit.orphan_rows(facts, "hospital_name", master, "hospital_name", "consumption").collect()]
    assert got == [("consumption", "hospital_name", "B", 2)]


def test_distributed_numbering_matches_single_window(spark):
    from loxlake.operators.star import keyed_dimension
    rnd = random.Random(5)
    # Made-up master rows for the test, with repeated and NULL keys.
    rows = [(f"City {rnd.randrange(30):02d}", f"Hospital {rnd.randrange(400):04d}", Decimal(rnd.randrange(9)))
            for _ in range(2000)] + [(None, "Hospital X", Decimal(1)), ("City X", None, Decimal(2))]
    df = spark.createDataFrame(rows, "hospital_city string, hospital_name string, storage_capacity decimal(18,6)")
    small = keyed_dimension(df, ["hospital_city", "hospital_name"], "hospital_key")
    large = keyed_dimension(df.repartition(7), ["hospital_city", "hospital_name"], "hospital_key")
    a, b = sorted(tuple(r) for r in small.collect()), sorted(tuple(r) for r in large.collect())
    assert a == b
    assert [r[0] for r in a] == list(range(len(a)))
    assert sorted(a, key=lambda r: (r[1], r[2])) == a


def test_approx_outliers_within_allowed_bounds(spark):
    import math
    import os
    from collections import Counter

    from loxlake.plans import reports
    from loxlake.plans.model import SupplyModel
    from tests.conftest import data_dir
    folder = os.path.join(data_dir(), "odd")
    readings = [(r["hospital_name"], float(r["consumption_tons"]))
                for r in SupplyModel.from_folder(spark, folder).consumption.collect()]
    groups = {}
    for name, v in readings:
        groups.setdefault(name, []).append(v)
    bounds = {}
    for name, values in groups.items():
        values.sort()
        n = len(values)
        middle = (n + 1) / 2
        ranks = [r for r in range(1, n + 1) if abs(r - middle) <= 0.01 * n] or [math.floor(middle)]
        bounds[name] = (values[min(ranks) - 1], values[max(ranks) - 1])
    out = reports.consumption_outliers_approx(spark, folder).collect()
    flagged = Counter((r["hospital_name"], r["consumption_tons"]) for r in out)
    for r in out:
        lo, hi = bounds[r["hospital_name"]]
        assert lo <= r["hospital_median"] <= hi
        assert r["consumption_tons"] < 0.2 * hi
    must = Counter((k, v) for k, v in readings if v < 0.2 * bounds[k][0])
    for key, count in must.items():
        assert flagged[key] >= count
