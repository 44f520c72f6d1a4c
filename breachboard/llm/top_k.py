"""Exact top-k search by inner product, with block-at-a-time pruning.

Vectors are cut into blocks. A block's maxima for each component bound what any
of its vectors can score, so a query visits blocks from the highest bound down
and stops where no block can still reach its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 8192
VECTORS_AT_ONCE = 65_536
BLOCK_VECTORS = 512
#: Integers up to here are exact in double precision.
EXACT = 2**53

FOUND_SCHEMA = "query_id long, query_key long, vec_id long, score long"


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``numbers``, an array of longs. A query's
    own id is no answer to it. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. A query with fewer
    than ``k`` answers gets them all.

    Rows take no part if their id or vector is NULL or the vector holds NULL.
    Of vectors with different lengths, the shorter is continued with zeros.
    Repeated query rows count once; repeated vectors are answers as often as
    they occur. Scores must fit into a long.

    Queries are sent to the executors in blocks of a bounded size, each of
    which takes one pass over the vectors. A task keeps ``k`` answers for each
    query, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    whole = "vec_id is not null and numbers is not null and not exists(numbers, x -> x is null)"
    vectors = vectors.where(whole).select("vec_id", "numbers")
    queries = queries.where(whole).select("vec_id", "numbers").distinct()
    block = F.xxhash64("vec_id", "numbers")
    blocks = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    found = None
    for number in range(blocks):
        part = queries.where(F.pmod(block, F.lit(blocks)) == number)
        rows = part.select("vec_id", block.alias("key"), "numbers").toArrow()
        asked = spark.sparkContext.broadcast(
            (rows["vec_id"].to_numpy(), rows["key"].to_numpy(), _matrix(rows["numbers"]))
        )
        best = vectors.mapInArrow(_searcher(asked, k), FOUND_SCHEMA)
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists as rows of a matrix, with zeros after the shorter ones."""
    lengths = pc.list_value_length(lists).to_numpy()
    width = int(lengths.max()) if len(lengths) else 0
    filled = np.zeros((len(lengths), width), dtype=np.int64)
    filled[np.arange(width) < lengths[:, None]] = pc.list_flatten(lists).to_numpy()
    return filled


def _searcher(asked: Broadcast, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, queries = asked.value
        best = BestAnswers(ids, queries, k)
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= VECTORS_AT_ONCE:
                best.search(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
        if rows:
            best.search(pa.Table.from_batches(waiting))
        query, vec_id, score = best.answers()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[query]), pa.array(keys[query]), pa.array(vec_id), pa.array(score)],
            ["query_id", "query_key", "vec_id", "score"],
        )

    return search


class BestAnswers:
    """The best answers so far to a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.query = np.empty(0, dtype=np.int64)
        self.vec_id = np.empty(0, dtype=np.int64)
        self.score = np.empty(0, dtype=np.int64)
        #: The k-th best score of each query, or minus infinity before k answers.
        self.least = np.full(len(ids), -np.inf)

    def answers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.query, self.vec_id, self.score

    def search(self, vectors: pa.Table) -> None:
        """Take the vectors of a table into account."""
        ids, numbers = vectors["vec_id"].to_numpy(), _matrix(vectors["numbers"])
        if not len(self.ids):
            return
        width = min(numbers.shape[1], self.queries.shape[1])
        numbers, queries = numbers[:, :width], self.queries[:, :width]
        highest = float(np.abs(numbers, dtype=float).max(initial=0)) * float(
            np.abs(queries, dtype=float).max(initial=0)
        )
        if highest * max(width, 1) < EXACT:
            numbers, queries = numbers.astype(float), queries.astype(float)
        order = _similar_together(numbers)
        ids, numbers = ids[order], numbers[order]
        starts = np.arange(0, len(ids), BLOCK_VECTORS)
        high = np.maximum.reduceat(numbers, starts).astype(float)
        low = np.minimum.reduceat(numbers, starts).astype(float)
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        bounds = bounds * (1 + 1e-12 * np.sign(bounds))
        visits = np.argsort(-bounds, axis=1)
        for visit in visits.T:
            hopeful = np.flatnonzero(bounds[np.arange(len(visit)), visit] >= self.least)
            if not len(hopeful):
                break
            for number in np.unique(visit[hopeful]):
                block = slice(starts[number], starts[number] + BLOCK_VECTORS)
                asking = hopeful[visit[hopeful] == number]
                self._add(asking, ids[block], queries[asking] @ numbers[block].T)

    def _add(self, asking: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the scores of one block for some queries."""
        other = ids[None, :] != self.ids[asking][:, None]
        least = self.least[asking]
        if len(ids) > self.k:
            reached = np.where(other, scores, -np.inf)
            least = np.maximum(least, np.partition(reached, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & other)
        old = np.isin(self.query, asking)
        query = np.concatenate([self.query[old], asking[row]])
        vec_id = np.concatenate([self.vec_id[old], ids[column]])
        score = np.concatenate([self.score[old], scores[row, column].astype(np.int64)])
        order = np.lexsort((vec_id, -score, query))
        query, vec_id, score = query[order], vec_id[order], score[order]
        first = np.searchsorted(query, query)
        place = np.arange(len(query)) - first
        last = place == self.k - 1
        self.least[query[last]] = score[last]
        kept = place < self.k
        self.query = np.concatenate([self.query[~old], query[kept]])
        self.vec_id = np.concatenate([self.vec_id[~old], vec_id[kept]])
        self.score = np.concatenate([self.score[~old], score[kept]])


def _similar_together(numbers: np.ndarray) -> np.ndarray:
    """An order in which vectors close to one of some pivots are neighbours.

    The narrower the range of a block, the more blocks a query can skip.
    """
    pivots = numbers[:: max(1, len(numbers) // 64)][:64].astype(float)
    return np.argsort((numbers @ pivots.T).argmax(axis=1), kind="stable")
