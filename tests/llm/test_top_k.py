"""Exact top-k search against sorting all scores."""

import random

import pytest

from breachboard.llm import top_k

SCHEMA = "vec_id long, numbers array<bigint>"


def plain_top_k(vectors, queries, k):
    rows = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        rows += [(q, rank, v, -s) for rank, (s, v) in enumerate(scored[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("largest", [1, 60, 2**29])
def test_equals_sorting_all_scores(spark, monkeypatch, largest):
    for name, value in (("BLOCK_VECTORS", 7), ("VECTORS_AT_ONCE", 100), ("QUERIES_AT_ONCE", 9)):
        monkeypatch.setattr(top_k, name, value)
    rng = random.Random(largest)
    vectors = [(k, [rng.randint(-largest, largest) for _ in range(rng.choice([5, 5, 3]))]) for k in range(400)]
    queries = vectors[::20]
    odd = [(None, [1]), (500, None), (501, [1, None])]
    table = spark.createDataFrame(vectors + odd, SCHEMA).repartition(3)
    asked = spark.createDataFrame(queries + queries[:3] + odd, SCHEMA)
    got = top_k.top_k_inner_products(table, asked, 5).collect()
    assert sorted(map(tuple, got)) == plain_top_k(vectors, queries, 5)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [2]), (2, [3]), (2, [3]), (3, [])], SCHEMA)
    got = top_k.top_k_inner_products(table, table.where("vec_id = 1"), 5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 6), (1, 2, 2, 6), (1, 3, 3, 0)]
    assert top_k.top_k_inner_products(table.limit(0), table, 5).count() == 0
    assert top_k.top_k_inner_products(table, table.limit(0), 5).count() == 0
