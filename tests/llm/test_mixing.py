"""The source mix against plain definitions on small made-up tables."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from breachboard.llm.mixing import closest_sum, fit_budget, mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, most=3):
    """Share by weights 1, 2, 3; what exceeds a limit is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: 1 + k % 3 for k, s in enumerate(names)}
    targets, capped = {}, set()
    while len(capped) < len(names):
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        rate = left / sum(weights[s] for s in names if s not in capped)
        targets = {s: most * sizes[s] if s in capped else rate * weights[s] for s in names}
        above = {s for s in names if s not in capped and targets[s] > most * sizes[s]}
        if not above:
            break
        capped |= above
    return targets


def random_documents(seed):
    rng = random.Random(seed)
    # Invented words; the sources' sizes differ widely, so that some targets reach their limits.
    scale = {None: 3, "a": 40, "b": 2, "c": 9, "ä": 1, "Z": 25}
    rows = []
    for k in range(300):
        source = rng.choice(list(scale))
        rows.append((k, " \t".join(["w"] * rng.randint(0, scale[source])), source, "clash"))
    return [*rows, rows[0], rows[0], (None, "x y", "a", None), (None, None, "a", None), (900, "", "only blank", "")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_are_met(spark, seed):
    rows = random_documents(seed)
    table = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(table).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter(
        (d, s, len((t or "").split())) for d, t, s, _ in rows
    )
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in ([0] if r.size == 0 else [k * r.size for k in range(4)])
    assert targets == pytest.approx(plain_targets(sizes))
    assert all(r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - targets[s]) <= 2 for s in sizes)
    again = mix_sources(table.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None, None), (2, " \n", "a", None)], SCHEMA)
    assert [(r.target, r.taken) for r in mix_sources(blank).collect()] == [(0.0, 0)] * 2


def test_knapsack_finds_the_closest_sum():
    rng = random.Random(5)
    for _ in range(200):
        sizes = rng.sample(range(1, 30), 4)
        counts = [rng.randint(0, 3) for _ in sizes]
        wanted = rng.randint(0, 60)
        chosen = closest_sum(sizes, counts, wanted)
        assert all(0 <= n <= c for n, c in zip(chosen, counts))
        sums = {
            sum(n * s for n, s in zip(ns, sizes)) for ns in itertools.product(*(range(c + 1) for c in counts))
        }
        found = sum(n * s for n, s in zip(chosen, sizes))
        assert abs(found - wanted) == min(abs(s - wanted) for s in sums)


def test_large_budgets_are_fitted_exactly():
    sizes, counts = [1, 7, 500, 90_001, 2_000_003], [40, 900, 10**7, 5000, 3]
    budget = 1_234_567_891
    taken = fit_budget(sizes, counts, budget)
    assert all(0 <= n <= c for n, c in zip(taken, counts))
    assert sum(n * s for n, s in zip(taken, sizes)) == budget
