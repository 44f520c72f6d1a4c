"""Benchmark passages against a search of every window at every place."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from breachboard.llm.decontamination import find_benchmark_passages, item_digest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def search(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for k in range(max(1, len(item) - window + 1) if item else 0):
            part = item[k : k + window]
            for at in range(len(doc) - len(part) + 1):
                if doc[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_equals_search_of_every_window(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["a", "b", "É,", "9x", "C\n", "-"]) for _ in range(n))
    items = [(k, some(rng.choice([0, 2, 4, 7]))) for k in range(9)] + [(9, None), (10, "A b"), (10, "a B")]
    docs = [(k, some(rng.randint(0, 60))) for k in range(60)] + [(60, None), (61, ""), (61, "x a b x")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (10**6, 20):
        found = find_benchmark_passages(table, benchmark, window=4, item_chars_at_once=at_once)
        got = found.select("doc_id", "text", "found", item_digest(F.col("found.items")).alias("sha")).collect()
        assert len(got) == len(docs)
        for row in got:
            n, hit, ids = search(row.text, items, 4)
            assert (row.found.n_words, row.found.n_hit, row.found["items"]) == (n, hit, ids)
            assert row.sha == hashlib.sha256(",".join(ids).encode()).hexdigest()
            spans = " ".join(row.text[s.start : s.end] for s in row.found.spans)
            assert len(words(spans)) == hit


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, found string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first().found.n_words == 2
    assert find_benchmark_passages(docs.limit(0), none).count() == 0


def test_items_without_id_mark_words_only(spark):
    docs = spark.createDataFrame([(1, "so a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b"), (7, "b c")], "item_id long, text string")
    found = find_benchmark_passages(docs, items).first().found
    assert (found.n_hit, found["items"]) == (3, ["7"])
