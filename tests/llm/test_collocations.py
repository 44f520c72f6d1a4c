"""Mined phrases against counting every phrase by itself."""

import random
import re
from collections import Counter, defaultdict

import pytest

from breachboard.llm import collocations
from breachboard.llm.collocations import mine_collocations

SCHEMA = "doc_id long, text string, lang string, n string, score int"


def plain_collocations(rows, least, phrases, absorbed):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, n in totals.items():
        f = counts[lang]
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {
            longer[i : i + k]
            for longer, a in candidates.items()
            for k in range(2, len(longer))
            for i in range(len(longer) - k + 1)
            if 100 * a >= absorbed * f[longer[i : i + k]]
        }
        found = []
        for p, a in candidates.items():
            if p not in gone:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found)[:phrases], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("absorbed", [100, 60])
def test_equals_plain_counting(spark, monkeypatch, absorbed):
    for name, value in (("TEXT_BYTES_AT_ONCE", 300), ("RUNS_AT_ONCE", 200), ("WINDOWS_AT_ONCE", 50)):
        monkeypatch.setattr(collocations, name, value)
    rng = random.Random(absorbed)
    # Invented words; \x1c and the no-break space belong to words, \x0b ends a piece.
    words = ["The", "the", "of", "Ünter", "ü", "a\x1cb", "c\u00a0d", "\x00", "日本", "x,", "y.", "z\x0b", "\t", "new york city", "q"]
    rows = [
        (k, rng.choice([" ", "  "]).join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de", None, ""]), "n", 1)
        for k in range(200)
    ]
    rows += [(None, None, "en", None, None), (1, "", "fr", None, None), rows[3], rows[3]]
    rows += [(k, "one two three four five six seven", "en", None, None) for k in range(7)]
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=6, phrases=40, absorbed=absorbed)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 6, 40, absorbed)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    """Counts as in a very large corpus, put in place of counted ones."""
    big = 3 * 10**12 + 7
    rows = [("en", [], 0, 9 * big), ("en", ["a"], 1, big), ("en", ["b"], 1, big - 5), ("en", ["a", "b"], 2, big - 11)]
    counted = spark.createDataFrame(rows, "lang string, words array<string>, length int, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counted)
    found = mine_collocations(spark.createDataFrame([], SCHEMA)).first()
    assert found["score"] == 1000 * (big - 11) * 9 * big // (big * (big - 5))


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0
