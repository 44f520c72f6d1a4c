"""Follow-up attacks, resolution times and late reports against plain counting.

Small rows here are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from breachboard.operators import outlook
from tests.fixtures import incident, make_model


def test_follow_ons_match_checking_every_pair(spark):
    rng = random.Random(3)
    days = [dt.date(2019, 1, 1) + dt.timedelta(rng.randint(0, 150)) for _ in range(200)]
    days += [dt.date(2024, 12, 1), dt.date(2024, 12, 2), dt.date(2024, 12, 31), dt.date(2025, 1, 1), None]
    rows = [
        incident(k, date=day and str(day), org=rng.choice([1, 1, 2, None]), attack=rng.choice([1, 2, 3, 99, None]))
        for k, day in enumerate(days)
    ]
    known = [
        (org, day, attack) for _, day, org, attack, *_ in rows if org and day and day.year < 2025 and attack in (1, 2, 3)
    ]
    starting, want = defaultdict(int), defaultdict(lambda: [0, 0])
    for org, day, attack in known:
        if dt.date(2019, 1, 31) <= day <= dt.date(2024, 12, 1):
            starting[attack] += 1
            gaps = [(other, (then - day).days) for who, then, other in known if who == org]
            for other in {o for o, gap in gaps if 1 <= gap <= 30}:
                want[attack, other][0] += 1
            for other in {o for o, gap in gaps if -30 <= gap <= -1}:
                want[attack, other][1] += 1
    found = outlook.attack_follow_ons(make_model(spark, rows)).collect()
    assert {tuple(r) for r in found} == {
        (*pair, starting[pair[0]], after, before, after / before if before else None)
        for pair, (after, before) in want.items()
    }


def test_open_incidents_stay_at_risk(spark):
    rows = [
        incident(1, hours=2.0),
        incident(2, hours=2.0),
        incident(3, hours=50.0),
        incident(4, date="2025-01-30", status="Unresolved", hours=1.0),
        incident(5, date="2025-02-01", status="Unresolved"),
        incident(6, date=None, status="Under Investigation"),
        incident(7, hours=-1.0),
        incident(8, hours=float("nan")),
        incident(9, hours=None),
        incident(10, status="Closed"),
        incident(11, severity=None, hours=0.0),
    ]
    found = {(r.severity, r.hours): tuple(r)[2:] for r in outlook.resolution_time_curve(make_model(spark, rows)).collect()}
    assert found == {("High", 2.0): (4, 2, 0.5), ("High", 50.0): (1, 1, 0.0), (None, 0.0): (1, 1, 0.0)}


def test_recent_months_are_scaled_by_the_growth_of_earlier_ones(spark):
    # January grew from 2 to 3 incidents, then to 4; February from 4 to 6.
    reports = [("01", "01", 2), ("01", "02", 1), ("01", "03", 1), ("02", "02", 4), ("02", "03", 2), ("03", "03", 5)]
    months = [(month, received) for month, received, n in reports for _ in range(n)]
    lines = [
        (k, dt.date(2024, int(month), 9), dt.datetime(2024, int(received), 20), "f", k)
        for k, (month, received) in enumerate(months)
    ]
    lines += [(0, dt.date(2024, 3, 1), dt.datetime(2024, 3, 25), "again", 1), (99, *lines[0][1:])]
    valid = spark.createDataFrame(
        lines, "incident_id long, incident_date date, received_at timestamp, file_name string, line_no long"
    )
    stored = spark.createDataFrame([(99,), (100,)], "incident_id long")
    found = {r.incident_month.month: (r.reported, r.expected) for r in outlook.unreported_incident_estimate(valid, stored).collect()}
    first, second = (3 + 6) / (2 + 4), 4 / 3
    assert found == {1: (4, 4.0), 2: (6, pytest.approx(6 * second)), 3: (5, pytest.approx(5 * first * second))}
    assert outlook.unreported_incident_estimate(valid.limit(0), stored).count() == 0
