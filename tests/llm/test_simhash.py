"""Fingerprints and groups against plain definitions."""

import random

import xxhash
from pyspark.sql import functions as F

from breachboard.llm import simhash as sim


def plain_fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Smallest reachable id of each document, by comparing all pairs."""
    low = dict.fromkeys(prints)
    for start in sorted(prints):
        waiting = [start] if low[start] is None else []
        while waiting:
            at = waiting.pop()
            if low[at] is None:
                low[at] = start
                waiting += [o for o in prints if low[o] is None and (prints[at] ^ prints[o]).bit_count() <= 2]
    return low


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = {k: " ".join(rng.choice(["Aa", "b", "c\u00a0d", "é", "e\n"]) for _ in range(rng.choice([0, 1, 2, 5, 40])))
             for k in range(150)}
    for k in range(150, 260):
        words = texts[rng.randrange(150)].split(" ")
        words[rng.randrange(len(words))] = "new"
        texts[k] = " ".join(words)
    texts |= {260: None, 261: "", 262: " \t"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in sim.near_duplicate_groups(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {k: r.component_id for k, r in got.items()} == smallest_reachable(prints)
    kept = sim.keep_one_per_group(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(smallest_reachable(prints).values()))


def test_one_row_stays_of_each_group(spark):
    """Repeated rows, one id for two texts, and groups with some or no ids."""
    a, b, c, d = ("red green blue", "one two three four", "salt and pepper", "up down left right")
    rows = [(1, a), (1, a), (None, a), (2, b), (2, c), (None, d), (None, d), (None, "north south east"), (3, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in sim.keep_one_per_group(docs).collect()]
    assert sorted(got, key=str) == sorted({(1, a), (2, b), (2, c), (None, d), (None, "north south east")}, key=str)


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(sim, "CROWDED_CELL", 3)
    rng = random.Random(4)
    prints = {0}
    while len(prints) < 120:
        flips = sum(1 << b for b in rng.sample(range(24), rng.choice([1, 2, 3])))
        prints.add(rng.choice(sorted(prints)) ^ flips)
    numbered = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(p,) for p in prints], "bits long")
    groups = {r.node: r.component for r in sim.connected_components(sim.linked_fingerprints(table)).collect()}
    want = smallest_reachable(numbered)
    assert {k: groups.get(p, p) for k, p in numbered.items()} == {k: numbered[v] for k, v in want.items()}


def test_cells_of_many_fingerprints_are_not_broadcast(spark):
    """Their number is a multiple of that of the fingerprints, whose size Spark goes by."""
    prints = spark.range(20_000).select(F.xxhash64("id").alias("bits")).distinct()
    cells = sim._shared_cells(prints)
    cells.collect()
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_empty_table(spark):
    assert sim.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
