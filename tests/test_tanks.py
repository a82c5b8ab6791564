"""Tank levels, critical episodes, demand shifts, shutdown plans and the oxygen balance against plain loops."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from loxlake.operators import maintenance, production, tanks

DAY = dt.date(2024, 1, 1)
READINGS = "date date, plant string, hospital_city string, hospital_name string, consumption_tons decimal(18,6)"
REFILLS = "date date, truck string, hospital_city string, hospital_name string, refill_tons decimal(18,6)"
TANKS = "hospital_city string, hospital_name string, storage_capacity decimal(18,6)"


def _day(i):
    return DAY + dt.timedelta(days=i)


def test_levels_equal_a_daily_loop(spark):
    rng = random.Random(2)
    sizes = {("A", "H"): Decimal("10"), ("B", "H"): Decimal("3.5"), ("A", "G"): None, ("A", "Z"): Decimal(0)}
    use, fill = [], []
    for city, name in [*sizes, ("C", "unknown")]:
        for i in rng.sample(range(150), 120):
            use += [(_day(i), "P", city, name, Decimal(rng.randrange(0, 3000)) / 1000) for _ in range(rng.choice([0, 1, 2]))]
            fill += [(_day(i), "T", city, name, Decimal(rng.randrange(0, 9000)) / 1000)] * rng.choice([0, 0, 1, 2])
    expected = {}
    for (city, name), size in sizes.items():
        level = size
        for i in range(150) if size else ():
            used = sum((x[4] for x in use if x[:1] + x[2:4] == (_day(i), city, name)), Decimal(0))
            filled = sum((x[4] for x in fill if x[:1] + x[2:4] == (_day(i), city, name)), Decimal(0))
            if any(x[:1] + x[2:4] == (_day(i), city, name) for x in use + fill):
                raw = level + filled - used
                level = min(size, max(Decimal(0), raw))
                row = (used, filled, size, level, max(raw - size, 0), max(-raw, 0), float(level) / float(size))
                expected[city, name, _day(i)] = tuple(map(float, row))
    rng.shuffle(use)
    got = tanks.physical_tank_levels(spark.createDataFrame(use, READINGS), spark.createDataFrame(fill, REFILLS),
                                     spark.createDataFrame([(*k, v) for k, v in sizes.items()], TANKS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected
    assert any(x[4] for x in expected.values()) and any(x[5] for x in expected.values())


def test_overflow_is_lost(spark):
    use = spark.createDataFrame([(_day(0), "P", "A", "H", Decimal(4)), (_day(1), "P", "A", "H", Decimal(1))], READINGS)
    fill = spark.createDataFrame([(_day(1), "T", "A", "H", Decimal(6))], REFILLS)
    rows = tanks.physical_tank_levels(use, fill, spark.createDataFrame([("A", "H", Decimal(10))], TANKS)).orderBy("date").collect()
    assert [(r.level_tons, r.overflow_tons) for r in rows] == [(6, 0), (10, 1)]


def test_episodes_equal_a_loop(spark):
    rng = random.Random(3)
    rows = [(_day(i), name, rng.choice(["LOW", "HIGH", "CRITICAL", "CRITICAL", "MEDIUM"]), rng.random())
            for name in ("H", "G", None) for i in rng.sample(range(80), 60) for _ in range(rng.choice([1, 1, 2]))]
    expected = []
    for name in ("H", "G", None):
        days = sorted({x[0] for x in rows if x[1] == name})
        worst = {}
        for day in days:
            found = {x[2] for x in rows if x[:2] == (day, name)}
            worst[day] = "CRITICAL" if "CRITICAL" in found else "HIGH" if "HIGH" in found else "LOW"
        at = 0
        while at < len(days):
            end = at
            while end + 1 < len(days) and worst[days[end + 1]] == worst[days[at]]:
                end += 1
            if worst[days[at]] == "CRITICAL":
                first = at
                while first and worst[days[first - 1]] == "HIGH":
                    first -= 1
                low = min(x[3] for x in rows if x[1] == name and days[at] <= x[0] <= days[end])
                expected.append((name, days[at], days[end], end - at + 1, low, (days[at] - days[first]).days, end == len(days) - 1))
            at = end + 1
    risk = spark.createDataFrame(rows, "date date, hospital_name string, risk_level string, fill_pct double")
    assert sorted(map(tuple, tanks.critical_episodes(risk).collect()), key=str) == sorted(expected, key=str)


def test_shifts_equal_trying_every_date(spark):
    rng = random.Random(4)
    series = {"up": [1] * 40 + [3] * 50, "tie": [1, 2, 1, 2] * 20, "flat": [2] * 80, "short": [1] * 55}
    series["noise"] = [Decimal(rng.randrange(1000, 2000)) / 1000 + (i > 70) for i in range(120)]
    rows = [(_day(2 * i), "P", "A", name, Decimal(x)) for name, found in series.items() for i, x in enumerate(found)]
    rows += [(_day(i), "P", "A", None, Decimal(1)) for i in range(90)]
    got = {r.hospital_name: r for r in tanks.demand_level_shifts(spark.createDataFrame(rows, READINGS)).collect()}
    assert sorted(got) == ["noise", "tie", "up"]
    assert got["up"].shift_date == _day(80) and got["up"].explained == 1

    def squares(x):
        mean = sum(map(Decimal, x)) / len(x)
        return sum((Decimal(v) - mean) ** 2 for v in x)

    for name in got:
        x = series[name]
        left, at = min((round(squares(x[:i]) + squares(x[i:]), 15), i) for i in range(28, len(x) - 27))
        assert got[name].shift_date == _day(2 * at)
        assert got[name].explained == pytest.approx(float(1 - left / squares(x)))
        assert got[name].before_tons == pytest.approx(float(sum(map(Decimal, x[:at])) / at))


def test_shutdowns_equal_a_greedy_loop(spark):
    rng = random.Random(5)
    as_of = dt.date(2026, 6, 5)
    rows = [(f"P{i:02}", rng.choice(["X", "Y", None]), as_of + dt.timedelta(days=rng.randrange(-100, 300, 7)), rng.randrange(1, 30)) for i in range(40)]
    status = spark.createDataFrame(rows, "plant string, zone string, next_due date, duration_days int")
    expected, ends = {}, {}
    for plant, zone, due, days in sorted(rows, key=lambda x: (x[2], x[0])):
        start = max(due, as_of)
        if zone in ends and zone is not None:
            start = max(start, ends[zone] + dt.timedelta(days=60))
        ends[zone] = start + dt.timedelta(days=days)
        expected[plant] = (zone, due, start, ends[zone], (start - due).days)
    assert {r.plant: tuple(r)[1:] for r in maintenance.shutdown_plan(status, as_of).collect()} == expected


def test_oxygen_balance_adds_up(spark):
    made = spark.createDataFrame([(_day(0), "P", Decimal(5), Decimal(2)), (_day(0), "P", Decimal(5), None), (_day(40), None, None, Decimal(1))],
                                 "date date, plant string, production_tons decimal(18,6), delivered_tons decimal(18,6)")
    drops = spark.createDataFrame([(_day(1), "T", "A", "H", Decimal(3)), (_day(2), "?", "A", "H", Decimal(4))], REFILLS)
    use = spark.createDataFrame([(_day(1), "P", "A", "H", Decimal(1)), (_day(2), None, "A", "H", Decimal(2))], READINGS)
    trucks = spark.createDataFrame([("T", "P")], "truck string, plant string")
    got = sorted(map(tuple, production.oxygen_balance(made, drops, trucks, use).collect()), key=str)
    assert got == [("2024-01", "P", 10, 2, 3, 1, -1, 2), ("2024-01", None, 0, 0, 4, 2, -4, 2), ("2024-02", None, 0, 1, 0, 0, 1, 0)]
