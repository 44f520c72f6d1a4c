"""The weighted draw and the radix sort against plain versions."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from breachboard.llm import resampling
from breachboard.llm.resampling import draw_like_target, radix_ranks

BUCKETS = 10_000
SCHEMA = "doc_id long, text string, score string, rank int"


def plain_buckets(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def plain_draw(rows, target, percent):
    s, t = [0] * BUCKETS, [0] * BUCKETS
    for counts, texts in ((s, [text for _, text, *_ in rows]), (t, target)):
        for text in texts:
            for bucket in plain_buckets(text)[1]:
                counts[bucket] += 1
    total_s, total_t = sum(s), sum(t)
    found = []
    for doc_id, text, *_ in rows:
        n, buckets = plain_buckets(text)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (total_s + BUCKETS) / ((s[b] + 1) * (total_t + BUCKETS))))
            for b in buckets
        )
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found.append((n, doc_id, len(buckets), weight, score))
    long_enough = sorted((-f[4], f[1] is None, f[1] or 0, f) for f in found if f[0] >= 20)
    ranks = {id(f): r for r, (*_, f) in enumerate(long_enough[: percent * len(long_enough) // 100], 1)}
    return sorted((str(f[1]), *f[2:], ranks.get(id(f)) or 0) for f in found)


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_equals_a_plain_draw(spark, percent):
    rng = random.Random(percent)
    # Invented words, some with capitals and letters beyond ASCII.
    vocabulary = ["Alpha", "beta", "ÉTÉ", "x1", "don't", "der", "日本"]
    rows = [
        (k, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 19, 20, 60]))), "clash", 1) for k in range(200)
    ]
    rows += [(None, rows[5][1], None, None), (None, None, None, None), rows[7], rows[7], (-5, "", "", 0)]
    target = ["alpha beta x1 alpha beta", None, "der der"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw_like_target(docs, benchmark, percent=percent).collect()
    assert sorted((str(r[0]), *r[1:4], r[4] or 0) for r in got) == plain_draw(rows, target, percent)


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([(1, "a " * 30, None, None)], SCHEMA)
    none = docs.limit(0)
    assert draw_like_target(none, docs.select("text")).count() == 0
    assert draw_like_target(docs, none.select("text"), percent=100).first()["rank"] == 1


def test_radix_ranks_equal_a_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "DIGIT_BITS", 3)
    monkeypatch.setattr(resampling, "RUN_ROWS", 16)
    rng = random.Random(3)
    rows = [(rng.choice([7, 7, 7, rng.randint(-300, 300)]), rng.choice([None, rng.randint(-9, 2**40)])) for _ in range(500)]
    table = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = radix_ranks(table, [F.col("a"), F.col("b")]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [tuple(r)[:2] for r in got] == sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0))
