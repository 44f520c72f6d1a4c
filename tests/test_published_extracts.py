"""Extracts of changes and open data against plain Python. All rows are made up."""

import random
from collections import Counter, defaultdict

from breachboard.operators.anonymous import anonymous_incidents
from breachboard.operators.reports import flat_incidents
from tests.fixtures import incident, make_model


def test_every_published_place_covers_five_organisations(spark):
    rng = random.Random(0)
    sectors, cities = ["Banking"] * 4 + ["Telecom", None], ["Lagos"] * 3 + ["Kano", "Jos", None]
    orgs = [(k, f"Org {k}", rng.choice(sectors), rng.choice(cities)) for k in range(40)]
    same = {k: k - k % 2 if k < 10 else k for k in range(40)}
    days = ["2024-01-05", "2024-01-20"] * 3 + ["2024-02-01", None]
    rows = [
        incident(k, date=rng.choice(days), org=rng.randrange(42), attack=rng.choice([1, 2, 99])) for k in range(120)
    ]
    rows += [incident(200 + k, date="2024-03-01", org=k) for k in (3, 4)]
    left = [((r[1] and r[1].replace(day=1), *orgs[r[2]][2:]), same[r[2]]) for r in rows if r[2] < 40 and r[3] != 99]
    want = Counter()
    for detail in (3, 2, 1):
        covered = defaultdict(set)
        for place, org in left:
            covered[place[:detail]].add(org)
        for place, _ in left:
            if len(covered[place[:detail]]) >= 5:
                want[(*place[:detail], *[None] * (3 - detail), detail)] += 1
        left = [(place, org) for place, org in left if len(covered[place[:detail]]) < 5]
    want[None, None, None, None] += len(left)
    unified = spark.createDataFrame(list(same.items()), "org_id long, unified_org_id long")
    found = anonymous_incidents(make_model(spark, rows, organizations=orgs), unified).collect()
    assert Counter(tuple(r)[:4] for r in found) == want
    assert {detail for *_, detail in want} == {None, 1, 2, 3}
