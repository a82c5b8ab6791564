"""Maintenance status on a fixed calendar, and zone conflicts against brute force."""

import datetime as dt
import itertools
import random

from loxlake.operators import maintenance
from loxlake.schemas import MAINTENANCE_CALENDAR

CALENDAR = [("Barcelona", dt.date(2023, 8, 1), 20, 2, "Z1"), ("Zaragoza", dt.date(2023, 6, 1), 15, 3, "Z1"),
            ("Gijon", dt.date(2023, 10, 1), 8, 3, "Z2"), ("Alicante", dt.date(2023, 12, 1), 12, 3, None),
            ("Madrid", dt.date(2025, 1, 1), 22, 2, "Z2"), ("Leap", dt.date(2024, 2, 29), 5, 1, "Z2")]


def test_status_and_counts(spark):
    cal = spark.createDataFrame(CALENDAR, MAINTENANCE_CALENDAR)
    rows = {r["plant"]: r for r in maintenance.maintenance_status(cal, "2026-06-05").collect()}
    assert rows["Barcelona"]["days_until_due"] == -308 and rows["Barcelona"]["status"] == "OVERDUE"
    assert rows["Zaragoza"]["days_until_due"] == -4
    assert rows["Gijon"]["days_until_due"] == 118 and rows["Gijon"]["status"] == "OK"
    assert rows["Madrid"]["next_due"] == dt.date(2027, 1, 1)
    assert rows["Leap"]["next_due"] == dt.date(2025, 2, 28)
    counts = maintenance.maintenance_counts(maintenance.maintenance_status(cal, "2026-06-05")).collect()[0]
    assert (counts["overdue"], counts["due_soon"], counts["on_schedule"]) == (3, 0, 3)


def test_status_boundaries(spark):
    cal = spark.createDataFrame([("A", dt.date(2025, 6, 4), 1, 1, None), ("B", dt.date(2025, 6, 5), 1, 1, None),
                                 ("C", dt.date(2025, 9, 2), 1, 1, None), ("D", dt.date(2025, 9, 3), 1, 1, None)],
                                MAINTENANCE_CALENDAR)
    got = {r["plant"]: (r["days_until_due"], r["status"])
           for r in maintenance.maintenance_status(cal, "2026-06-05").collect()}
    assert got == {"A": (-1, "OVERDUE"), "B": (0, "DUE_SOON"), "C": (89, "DUE_SOON"), "D": (90, "OK")}


def test_conflicts_match_all_pairs(spark):
    rnd = random.Random(3)
    cal = [(f"P{i:02d}", dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(400)), rnd.randrange(0, 40),
            rnd.choice([1, 2]), rnd.choice(["Z1", "Z2", "Z3", None])) for i in range(40)]
    df = spark.createDataFrame(cal, MAINTENANCE_CALENDAR)
    status = maintenance.maintenance_status(df, "2025-01-01")
    got = {(r["plant_a"], r["plant_b"]): (r["start_a"], r["start_b"], r["gap"]) for r in
           maintenance.maintenance_conflicts(maintenance.maintenance_timeline(status), df, 60, 7).collect()}
    nxt = {r["plant"]: (r["next_due"], r["duration_days"], r["zone"]) for r in status.collect()}
    want = {}
    for a, b in itertools.combinations(sorted(nxt), 2):
        (sa, da, za), (sb, db, zb) = nxt[a], nxt[b]
        if za is None or za != zb:
            continue
        ea, eb = sa + dt.timedelta(days=da), sb + dt.timedelta(days=db)
        first, other = sorted([(sa, ea, a), (sb, eb, b)])
        gap = (other[0] - first[1]).days
        if gap < 60:
            want[(a, b)] = (sa, sb, gap)
    assert got == want and want
