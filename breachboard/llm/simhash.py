"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are embedded as 16 bit counts, one for each segment of
four bits. The Manhattan distance between two such vectors never exceeds the
number of differing bits, so only fingerprints that are close in the grid of
vectors need an exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachboard.llm.components import connected_components
from breachboard.sources.workspace import shared_root

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
CROWDED_CELL = 64
HASHES_AT_ONCE = 1 << 16

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of UTF-8 ``text``, as a signed integer.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is set when
    it is set in over half of the shingles' hashes. A text with fewer words
    than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    shingles = (
        map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        if len(words) > shingle_words
        else iter([b" ".join(words)])
    )
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(n)), "<u8", n
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_of(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A column function giving the fingerprint of a text column."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64()
        )

    return fingerprint


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document with its fingerprint and near-duplicate group.

    Documents link when their fingerprints differ in at most two bits, and
    groups are what links connect. Returns ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest document id of the
    group. NULL and blank texts have fingerprint zero and link like any other.
    Repeated rows stay and share a group; a document without id is grouped but
    never names a group, so ``component_id`` is NULL where a group has no ids.
    """
    marked = _fingerprints(docs, id_column, text_column, shingle_words)
    prints = _components(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    smallest = prints.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = prints.join(smallest, "component").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def keep_one_per_group(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group.

    It is the one with the smallest id; a row without id stays only when its
    whole group has none. Among rows with equal ids a hash of the text decides,
    and of rows that have the text in common too, any one stays.
    """
    digest = F.xxhash64(text_column)
    marked = _fingerprints(docs.withColumn("_digest", digest), id_column, text_column, shingle_words, "_digest")
    rows = marked.groupBy("bits", "doc_id", "_digest").agg(F.count(F.lit(1)).alias("times"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_digest", "times")
    prints = _components(rows.groupBy("bits").agg(F.min(order).alias("first")))
    kept = prints.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_kept_id"), F.col("first._digest").alias("_kept"), "first.times"
    ).checkpoint()
    same = F.col(id_column).eqNullSafe(F.col("_kept_id")) & (digest == F.col("_kept"))
    single = docs.join(kept.where("times = 1"), same, "left_semi")
    if kept.where("times > 1").isEmpty():
        return single
    repeated = docs.join(kept.where("times > 1"), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates([id_column, text_column]))


def _fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int, *others: str
) -> DataFrame:
    """Stored ids and fingerprints of all documents."""
    shared_root(docs.sparkSession)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        fingerprint_of(shingle_words)(F.col(text_column)).alias("bits"),
        *others,
    ).checkpoint()


def _components(prints: DataFrame) -> DataFrame:
    """``prints``, one row for each fingerprint, with the component it belongs to."""
    found = connected_components(linked_fingerprints(prints.select("bits")))
    return prints.join(found.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges that connect all distinct fingerprints within two bits.

    ``prints`` has one column ``bits`` without repeats. Two vectors within
    Manhattan distance 2 share a cell that is at most one step from both, so each
    fingerprint is entered in its own cell and those one step away. Within a
    cell, pairs are compared exactly. A crowded cell would give too many
    pairs; its fingerprints meet at the bit patterns one flip away instead.
    Such a pattern has at most 65 fingerprints around it, all within two bits
    of each other, so linking them to the smallest keeps every connection.
    """
    shared = _shared_cells(prints).checkpoint()

    sparse = shared.where(F.col("size") <= CROWDED_CELL).select("cell", "bits")
    other = sparse.select("cell", F.col("bits").alias("dst"))
    differing = F.bit_count(F.col("bits").bitwiseXOR(F.col("dst")))
    pairs = sparse.join(other, "cell").where((F.col("bits") < F.col("dst")) & (differing <= MAX_BITS))

    crowded = shared.where(F.col("size") > CROWDED_CELL).select("bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *(_unit(k) for k in range(64)))
    around = crowded.select(
        "bits", F.explode(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f))).alias("pattern")
    )
    meeting = around.groupBy("pattern").agg(
        F.min("bits").alias("src"), F.collect_set("bits").alias("near")
    )
    hubs = meeting.where(F.size("near") > 1).select("src", F.explode("near").alias("dst"))
    return pairs.select(F.col("bits").alias("src"), "dst").union(hubs.where("src <> dst")).distinct()


def _shared_cells(prints: DataFrame) -> DataFrame:
    """Each fingerprint with its cells that others have too, and their ``size``.

    Spark estimates the cells by the size of the fingerprints, of which each has up to
    33 cells. Without the hint it would take them for a table small enough to broadcast.
    """
    cells = prints.select("bits", F.explode(_grid_cells(F.col("bits"))).alias("cell")).where(
        "cell is not null"
    )
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return cells.hint("merge").join(sizes, "cell")


def _unit(bit: int) -> Column:
    """The long with only ``bit`` set."""
    return F.shiftleft(F.lit(1).cast("long"), bit)


def _grid_cells(bits: Column) -> Column:
    """The cell of a fingerprint and the cells one step away, NULLs between.

    A cell is a vector of 16 bit counts from 0 to 4, packed into one long with
    four bits each.
    """
    ones = F.lit(0x1111111111111111)
    count = sum(
        (F.shiftrightunsigned(bits, k).bitwiseAND(ones) for k in range(1, 4)),
        bits.bitwiseAND(ones),
    )
    steps = []
    for k in range(0, 64, 4):
        segment = F.shiftrightunsigned(count, k).bitwiseAND(F.lit(15))
        steps += [F.when(segment < 4, count + _unit(k)), F.when(segment > 0, count - _unit(k))]
    return F.array(count, *steps)
