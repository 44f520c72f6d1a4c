"""Drawing the documents that are most like a target distribution.

Every document is weighed by how much more frequent its words and short word
sequences are in the target texts than in all documents (hashed into a fixed
number of buckets). Random noise added to the weights makes the highest scores
a sample without replacement. A distributed radix sort ranks them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachboard.llm.decontamination import words_of
from breachboard.sources.workspace import shared_root

BUCKETS = 10_000
LEAST_WORDS = 20
#: Documents drawn of every hundred that are long enough.
PERCENT = 5
SEED = 42
DIGIT_BITS = 16
#: Rows that one task orders by a digit.
RUN_ROWS = 1 << 16
#: Accuracy of the quantile that tells which scores can't be among the highest.
ACCURACY = 10_000

_WEIGHED = pa.struct([("n_words", pa.int64()), ("weight", pa.int64())])


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the buckets of all runs of one to three words."""
    words = words_of(text)
    n = len(words)
    pairs = map(b" ".join, zip(words, words[1:]))
    triples = map(b" ".join, zip(words, words[1:], words[2:]))
    features = map(zlib.crc32, chain(words, pairs, triples))
    return n, np.fromiter(features, np.uint32, n + max(0, n - 1) + max(0, n - 2)) % buckets


def count_buckets(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                total += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = texts.select(text_column).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(everywhere: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths."""
    buckets = len(everywhere)
    all_features, target_features = int(everywhere.sum()), int(in_target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_features + buckets) / ((s + 1) * (target_features + buckets))))
            for s, t in zip(everywhere.tolist(), in_target.tolist())
        ],
        dtype=np.int64,
    )


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """All documents with their scores, and the ranks of those drawn.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from
    1; NULL if not drawn). ``percent`` of the documents with at least
    ``least_words`` words are drawn, those with the highest scores; ties go to
    the smaller id. ``target`` has a column ``text``.

    NULL and empty texts have no features and weight zero. Repeated rows are
    drawn like different ones. Of equal scores, rows without id come last; all
    of them have the same noise. An empty target is no error: weights then only
    favour rare features.

    Texts are read twice, once to count and once to weigh. Only the ``buckets``
    counts reach the Spark driver.
    """
    shared_root(docs.sparkSession)
    gains = bucket_gains(
        count_buckets(docs, text_column, buckets), count_buckets(target, "text", buckets)
    )

    @F.arrow_udf("struct<n_words:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.cast(pa.binary()):
            n, features = feature_buckets(text.as_py(), buckets)
            found.append({"n_words": n, "weight": int(gains[features].sum())})
        return pa.array(found, _WEIGHED)

    n = F.col("weighed.n_words")
    scored = (
        docs.select(F.col(id_column).alias("doc_id"), weigh(F.col(text_column)).alias("weighed"))
        .select(
            "doc_id",
            (n + F.greatest(n - 1, F.lit(0)) + F.greatest(n - 2, F.lit(0))).alias("n_features"),
            "weighed.weight",
            (F.col("weighed.weight") + noise(F.col("doc_id"), seed)).alias("score"),
            (n >= least_words).alias("eligible"),
        )
        .checkpoint()
    )
    columns = ["doc_id", "n_features", "weight", "score"]
    lowest = F.percentile_approx("score", max(0.0, 1 - percent / 100 - 2 / ACCURACY), ACCURACY)
    eligible, least = scored.where("eligible").agg(F.count(F.lit(1)), lowest).first()
    drawn = percent * eligible // 100
    hopeful = F.col("eligible") & (F.col("score") >= F.lit(least))
    if scored.where(hopeful).count() < drawn:
        hopeful = F.col("eligible")
    ranked = radix_ranks(
        scored.where(hopeful).select(*columns), [-F.col("score"), F.col("doc_id")]
    )
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    others = scored.where(~F.coalesce(hopeful, F.lit(False))).select(*columns)
    return ranked.withColumn("rank", rank).unionByName(
        others.withColumn("rank", F.lit(None).cast("long"))
    )


def radix_ranks(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """``rows`` with ``rank`` from 1 in ascending order of integer ``keys``.

    The first key counts most, and NULLs come last. Rows with equal keys get
    different ranks.

    The keys are cut into digits. From the last digit on, a stable counting sort
    moves every row to its place by that digit: the places of rows with smaller
    digits come first, then those of rows with the same digit that stood
    earlier. Rows are counted by digit and run of places, so a task only ever
    orders the rows of one run, however many have the same digit. Each pass is
    stored in the shared folder.
    """
    shared_root(rows.sparkSession)
    names = [f"_key_{k}" for k in range(len(keys))]
    keyed = rows.select("*", *(key.cast("long").alias(name) for name, key in zip(names, keys)))
    placed = keyed.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    ranges = placed.agg(*(f(name) for name in names for f in (F.min, F.max))).first()
    # Rows are numbered by partition at first, each from a multiple of 2**33.
    run = F.shiftright("_place", 33)
    for k in reversed(range(len(keys))):
        low, high = ranges[2 * k] or 0, ranges[2 * k + 1] or 0
        value = F.coalesce(F.col(names[k]) - low, F.lit(high - low + 1))
        for shift in range(0, (high - low + 1).bit_length(), DIGIT_BITS):
            digit = F.shiftright(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            placed = _place_by_digit(placed.withColumns({"_digit": digit, "_run": run})).checkpoint()
            run = F.floor(F.col("_place") / RUN_ROWS)
    return placed.withColumn("rank", F.col("_place") + 1).drop("_place", *names)


def _place_by_digit(placed: DataFrame) -> DataFrame:
    """One stable counting sort by ``_digit``, with new places from 0."""
    counts = placed.groupBy("_digit", "_run").agg(F.count(F.lit(1)).alias("rows"))
    digits = counts.groupBy("_digit").agg(F.sum("rows").alias("rows"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # There are at most 2**DIGIT_BITS digits, so one task can add them up.
    smaller = digits.select("_digit", F.sum("rows").over(before.orderBy("_digit")).alias("smaller"))
    earlier = F.sum("rows").over(before.partitionBy("_digit").orderBy("_run"))
    offsets = counts.withColumn("earlier", earlier).join(smaller, "_digit").select(
        "_digit", "_run", (F.coalesce("smaller", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("_offset")
    )
    turn = F.row_number().over(Window.partitionBy("_run", "_digit").orderBy("_place"))
    return (
        placed.withColumn("_turn", turn)
        .join(offsets, ["_digit", "_run"])
        .withColumn("_place", F.col("_offset") + F.col("_turn") - 1)
        .drop("_digit", "_run", "_turn", "_offset")
    )
