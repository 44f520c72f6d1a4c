"""Mixing sources of documents to target weights.

How often each document enters the mix is a subset-sum problem for each source.
Documents are counted by their exact length, so a plan needs only lengths and
counts, however many documents there are: every length gives its share, and a
bounded knapsack over short lengths fits the words that are still missing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachboard.operators.joins import bounded_broadcast
from breachboard.operators.numbering import number_within_groups
from breachboard.sources.workspace import shared_root

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeating.
WEIGHTS = (1, 2, 3)
#: How often a document may enter the mix.
MOST_REPEATS = 3
SEED = 42
#: Words that the knapsack places, about; whole shares of lengths fill the rest.
KNAPSACK_WORDS = 16_384

_PLAN_TYPE = "source string, size long, repeats long, extra long"


def count_words(text: Column) -> Column:
    """The number of runs without ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted from the source) and ``taken``. The mix is as
    large as all documents together. Sources share it by their weights, in the
    order of their names with NULL last, but none gives more than
    ``most_repeats`` times its words; others give what is then missing.

    A document enters the mix whole, as often as its source's target asks for or
    once more; which documents do is drawn by ``seed`` and their ids, so it
    doesn't depend on how the table is partitioned. NULL and blank texts have no
    words. Rows without id and repeated rows count like any other. An empty
    table gives an empty result.

    No source or length is confined to one task: documents are numbered over
    ranges, and only lengths with their counts are planned for each source.
    """
    shared_root(docs.sparkSession)
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).cast("string").alias("source"),
        count_words(F.col(text_column)).alias("size"),
    ).checkpoint()
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    targets = source_targets(lengths, weights, most_repeats).checkpoint()
    shared = lengths.alias("l").join(
        bounded_broadcast(targets).alias("t"), F.col("l.source").eqNullSafe(F.col("t.source"))
    )
    plan = (
        shared.select("l.*", "source_size", "target")
        .groupBy("source")
        .applyInPandas(_plan_source(most_repeats), _PLAN_TYPE)
        .join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .drop("named")
        .checkpoint()
    )
    drawn = number_within_groups(
        sized, ["source", "size"], [F.xxhash64(F.lit(seed), "doc_id")], rn="turn"
    )
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size"))
    once_more = (F.col("turn") <= F.col("extra")).cast("long")
    return drawn.alias("d").join(bounded_broadcast(plan).alias("p"), same).select(
        "doc_id",
        "d.source",
        "d.size",
        "source_size",
        "target",
        (F.col("d.size") * (F.col("repeats") + once_more)).alias("taken"),
    )


def source_targets(
    lengths: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Words wanted from each source: ``source``, ``source_size``, ``target``.

    Targets are the sources' weights times one common rate, or the most that a
    source can give. Sources reach their limits in the order of limit to
    weight. Each that does raises the rate of the others, and leaving a source at
    its limit without need lowers it, so the highest rate is the right one.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), number % len(weights))
    sources = (
        lengths.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = sources.withColumn("rate", left / open_weight)
    rate = F.max("rate").over(everything)
    return rated.select("source", "source_size", F.least("limit", rate * F.col("weight")).alias("target"))


def _plan_source(most_repeats: int):
    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        first = lengths.iloc[0]
        total, target = int(first["source_size"]), float(first["target"])
        repeats = min(most_repeats, int(target // total)) if total else 0
        budget = min(round(target) - repeats * total, total) if repeats < most_repeats else 0
        extra = fit_budget(lengths["size"].tolist(), lengths["documents"].tolist(), max(0, budget))
        return lengths[["source", "size"]].assign(repeats=repeats, extra=extra)

    return plan


def fit_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take, so that their words come as
    close to ``budget`` as possible. ``budget`` is at most the sum of all.

    Each size first gives its share, then the longest ones what still fits. The
    knapsack sees the rest of the budget.
    """
    total = sum(size * count for size, count in zip(sizes, counts))
    if not total or not budget:
        return [0] * len(sizes)
    taken = [count * budget // total for count in counts]
    missing = budget - sum(size * n for size, n in zip(sizes, taken))
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        if sizes[k] and missing > KNAPSACK_WORDS:
            more = min(counts[k] - taken[k], (missing - KNAPSACK_WORDS // 2) // sizes[k])
            taken[k] += max(0, more)
            missing -= sizes[k] * max(0, more)
    left = [count - n for count, n in zip(counts, taken)]
    return [n + more for n, more in zip(taken, closest_sum(sizes, left, missing))]


def closest_sum(sizes: list[int], counts: list[int], wanted: int) -> list[int]:
    """The bounded knapsack: numbers of items whose sizes add up closest to ``wanted``.

    Sums that can be reached are the bits of a number. For each sum, the last
    items taken are noted, which leads back to a full choice. Sums beyond twice the
    wanted one are never closer than taking nothing.
    """
    chosen = [0] * len(sizes)
    room = 2 * wanted + 1
    reached, last = 1, np.full(room, -1, dtype=np.int64)
    steps: list[tuple[int, int]] = []
    for k in sorted(range(len(sizes)), key=lambda k: sizes[k]):
        left, several = min(counts[k], room // sizes[k] if sizes[k] else 0), 1
        while left and not reached >> wanted & 1:
            several = min(several, left)
            fresh = (reached << several * sizes[k]) & ((1 << room) - 1) & ~reached
            if fresh:
                bits = np.frombuffer(fresh.to_bytes(room // 8 + 1, "little"), np.uint8)
                last[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(steps)
                reached |= fresh
            steps.append((k, several))
            left, several = left - several, 2 * several
    sums = np.flatnonzero(last >= 0)
    best = min([0, *sums.tolist()], key=lambda s: (abs(s - wanted), s))
    while best:
        k, several = steps[last[best]]
        chosen[k] += several
        best -= several * sizes[k]
    return chosen
