"""Finding passages of benchmark items inside documents.

All windows of the items go into one Aho-Corasick automaton. Each document is
normalised and scanned once, and matches are mapped back to words and to
character offsets of the original text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Text of items in one automaton, which takes about 400 bytes for each character.
ITEM_CHARS_AT_ONCE = 1_000_000

FOUND_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,runs:array<struct<first:bigint,after:bigint>>,"
    "spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
)
_RUN = pa.struct([("first", pa.int64()), ("after", pa.int64())])
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("runs", pa.list_(_RUN)),
        ("spans", pa.list_(_SPAN)),
        ("items", pa.list_(pa.string())),
    ]
)

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)
_automata: dict[str, ahocorasick.Automaton] = {}


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters A-Z (lower-cased) and non-ASCII characters."""
    return (text or b"").translate(_NORMAL).split()


def build_automaton(items: Iterable[tuple[str, str | None]], window: int) -> ahocorasick.Automaton:
    """An automaton over all windows of the items.

    A match gives the window's number of words and the ids of the items that
    hold it. Items with fewer words than a window are one window.
    """
    holders: dict[bytes, set[str]] = {}
    lengths: dict[bytes, int] = {}
    for item_id, text in items:
        words = words_of(text.encode() if text else None)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k : k + window]
            key = b" " + b" ".join(part) + b" "
            holders.setdefault(key, set()).add(item_id)
            lengths[key] = len(part)
    automaton = ahocorasick.Automaton()
    for key, ids in holders.items():
        automaton.add_word(key.decode("latin-1"), (lengths[key], tuple(sorted(ids - {""}))))
    automaton.make_automaton()
    return automaton


def _shared_automaton(items: Broadcast) -> ahocorasick.Automaton:
    """The automaton of broadcast items, built once in each Python worker."""
    key, window, rows = items.value
    if key not in _automata:
        _automata.clear()
        _automata[key] = build_automaton(rows, window)
    return _automata[key]


def scan_text(text: bytes | None, automaton: ahocorasick.Automaton, earlier: dict | None = None) -> dict:
    """Words of ``text`` that lie in a match, with ``earlier`` findings added."""
    words = words_of(text)
    runs = [(r["first"], r["after"]) for r in earlier["runs"]] if earlier else []
    items = set(earlier["items"]) if earlier else set()
    if words and len(automaton):
        normal = b" " + b" ".join(words) + b" "
        matches = list(automaton.iter(normal.decode("latin-1")))
        if matches:
            gaps = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
            after = np.searchsorted(gaps, [end for end, _ in matches]).tolist()
            for stop, (_, (length, ids)) in zip(after, matches):
                runs.append((stop - length, stop))
                items.update(ids)
    merged: list[list[int]] = []
    for first, stop in sorted(runs):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([first, stop])
    return {
        "n_words": len(words),
        "n_hit": sum(stop - first for first, stop in merged),
        "runs": [{"first": a, "after": b} for a, b in merged],
        "spans": _original_spans(text, merged),
        "items": sorted(items),
    }


def _original_spans(text: bytes | None, runs: list[list[int]]) -> list[dict]:
    """Character offsets in the original text of runs of words."""
    if not runs:
        return []
    places = [m.span() for m in _WORD.finditer((text or b"").decode())]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    found_column: str = "found",
    window: int = WINDOW_WORDS,
    item_chars_at_once: int = ITEM_CHARS_AT_ONCE,
) -> DataFrame:
    """``docs`` with a struct column telling where benchmark items occur.

    ``benchmark`` has ``item_id`` and ``text``. The struct holds ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``runs`` of hit words,
    ``spans`` (their character offsets in the original text) and ``items``
    (ids, sorted as text). NULL and empty documents have no words and no hits.
    Items that are NULL or blank match nothing; repeated items count once; an
    item without id still marks words but adds no id. All other columns of
    ``docs`` stay, but one named as ``found_column`` is replaced.

    The items are sent to every executor in blocks of a bounded size. One
    block is the usual case; more are scanned one after another, with findings
    merged, so a large benchmark costs time and not memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / item_chars_at_once))
    found = docs.withColumn(found_column, F.lit(None).cast(FOUND_TYPE))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = sorted(((r[0] or "", r[1] or "") for r in part.toLocalIterator()))
        key = hashlib.sha256(repr((window, rows)).encode()).hexdigest()
        scan = _scanner(spark.sparkContext.broadcast((key, window, rows)))
        found = found.withColumn(found_column, scan(F.col(text_column), F.col(found_column)))
        if blocks > 1:
            found = found.checkpoint()
    return found


def _scanner(items: Broadcast):
    @F.arrow_udf(FOUND_TYPE)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        automaton = _shared_automaton(items)
        before = earlier.to_pylist() if earlier.null_count < len(earlier) else [None] * len(texts)
        return pa.array(
            [
                scan_text(t, automaton, b)
                for t, b in zip(texts.cast(pa.binary()).to_pylist(), before)
            ],
            _FOUND,
        )

    return scan


def item_digest(items: Column) -> Column:
    """SHA-256 of comma-joined item ids, in lower-case hexadecimal digits."""
    return F.sha2(F.array_join(F.filter(items, lambda i: i != ""), ","), 256)
