"""Numbering rows within groups without sending a group to one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` moves every row
of a key to the same task. When one key holds a large share of the table
(many copies of one incident, or many deliveries of one incident) that task
holds the share alone. ``number_within_groups`` gives the same numbers with
work that stays spread out:

1. Identical rows are collapsed to one row with a multiplicity. Spark does
   this with partial aggregation, so a pile of copies of one row shrinks on
   the map side before anything is shuffled.
2. The distinct rows are range-partitioned and sorted by (key, order, every
   other column). Range boundaries are sampled from the data, so a key with
   many distinct rows is split across several partitions.
3. Inside each partition (Arrow batches, vectorised) every row learns how
   many rows of its key come before it in that partition and the previous
   row's values, and each partition reports a one-row summary: its first
   and last key, the number of rows of its last key and the last row's
   values.
4. From the summaries (one row per partition) a carry is computed for each
   partition's first key: how many rows of that key lie in earlier
   partitions, and the values of the row just before. The carry table is
   joined back by broadcast; its size is the partition count, which is
   fixed before the job runs.
5. Each distinct row expands back into its copies with consecutive numbers.
   Very large multiplicities are expanded in chunks spread over tasks.

The range boundaries are sampled, so two evaluations may cut a key at
different places. The rows numbered per partition are therefore stored once in
the shared folder, and both the summaries and the final join read that copy.

The result equals the window numbering with every column as the tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachboard.sources.workspace import shared_root

# Copies of one distinct row expanded by a single generator call; larger
# multiplicities are first cut into chunks of this size.
EXPAND_CHUNK = 100_000

_MULT = "__mult"
_PID = "__pid"
_LIDX = "__lidx"
_BEFORE = "__before"
_PREV = "__prev_"


def _new_runs(batch: pa.RecordBatch, keys: Sequence[str], last_key: tuple | None) -> np.ndarray:
    """True where a row starts a new key run: its key differs (NULL-safe)
    from the row before it. The first row is compared with ``last_key``, the
    key that ended the previous batch, or starts a run when there is none."""
    n = batch.num_rows
    new = np.zeros(n, dtype=bool)
    for i, k in enumerate(keys):
        col = batch.column(k)
        head = pa.nulls(1, col.type) if last_key is None else pa.array([last_key[i]], type=col.type)
        prev = pa.concat_arrays([head, col.slice(0, n - 1)])
        differs = pc.fill_null(pc.not_equal(col, prev), False)
        null_flip = pc.xor(pc.is_null(col), pc.is_null(prev))
        new |= pc.or_(differs, null_flip).to_numpy(zero_copy_only=False)
    if last_key is None:
        new[0] = True
    return new


def _number_partition(keys: Sequence[str], lag: Sequence[str]):
    """Per partition of sorted distinct rows: the partition id, each row's
    index, the copies of its key before it in this partition, and the
    previous row's ``lag`` values within the key (NULL at a run start)."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        last_key = None
        last_lag = [None] * len(lag)
        pos = 0  # copies seen so far in this partition
        run_start = 0  # position where the current key run began
        offset = 0  # distinct rows seen so far in this partition
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            new = _new_runs(batch, keys, last_key)
            mult = batch.column(_MULT).to_numpy(zero_copy_only=False).astype(np.int64)
            at = pos + np.cumsum(mult) - mult
            starts = np.where(new, at, -1)
            if not new[0]:
                starts[0] = run_start
            starts = np.maximum.accumulate(starts)
            cols = list(batch.columns) + [
                pa.array(np.full(n, pid, dtype=np.int32)),
                pa.array(np.arange(offset, offset + n, dtype=np.int64)),
                pa.array(at - starts),
            ]
            names = list(batch.schema.names) + [_PID, _LIDX, _BEFORE]
            for i, c in enumerate(lag):
                col = batch.column(c)
                head = pa.array([last_lag[i]], type=col.type)
                prev = pa.concat_arrays([head, col.slice(0, n - 1)])
                cols.append(pc.if_else(pa.array(new), pa.nulls(n, col.type), prev))
                names.append(_PREV + c)
                last_lag[i] = col[n - 1].as_py()
            yield pa.RecordBatch.from_arrays(cols, names=names)
            last_key = tuple(batch.column(k)[n - 1].as_py() for k in keys)
            run_start = int(starts[-1])
            pos = int(at[-1] + mult[-1])
            offset += n

    return run


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rn: str = "rn",
    lag: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``rn`` = 1, 2, ... within each ``keys`` group in ``order``
    (then every other column ascending, NULLs last), and for each column
    ``c`` in ``lag`` a column ``prev_c`` holding that column of the previous
    row of the group (NULL for the first).

    NULL keys form a group of their own, as in a window's PARTITION BY.
    """
    spark = df.sparkSession
    keys = list(keys)
    lag = list(lag)
    cols = df.columns
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in cols if c not in keys]
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order) + [F.col(c).asc_nulls_last() for c in rest]

    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_MULT))
    ranged = distinct.repartitionByRange(partitions, *sort).sortWithinPartitions(*sort)
    fields = list(distinct.schema.fields) + [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_LIDX, T.LongType(), False),
        T.StructField(_BEFORE, T.LongType(), False),
    ] + [T.StructField(_PREV + c, distinct.schema[c].dataType, True) for c in lag]
    shared_root(spark)
    numbered = ranged.mapInArrow(_number_partition(keys, lag), T.StructType(fields)).checkpoint()

    key_struct = F.struct(*[F.col(k) for k in keys])
    lag_struct = F.struct(*[F.col(c) for c in lag]) if lag else F.lit(None)
    summary = numbered.groupBy(_PID).agg(
        F.min_by(key_struct, F.col(_LIDX)).alias("first_key"),
        F.max_by(key_struct, F.col(_LIDX)).alias("last_key"),
        F.max_by(F.col(_BEFORE) + F.col(_MULT), F.col(_LIDX)).alias("tail"),
        F.max_by(lag_struct, F.col(_LIDX)).alias("last_lag"),
    )
    # One row per non-empty partition, so windows with no PARTITION BY are
    # fine here. A key that ends partition q and goes on into p > q fills
    # every partition between them; a run of partitions starts wherever the
    # last key changes, and the carry into p is the running sum of tails of
    # the run that ends just before p, when that run's key is p's first key.
    by_pid = Window.orderBy(_PID)
    s = summary.select("*", F.lag("last_key").over(by_pid).alias("prev_last_key"))
    s = s.withColumn(
        "run_id",
        F.sum(F.when(F.col("prev_last_key").eqNullSafe(F.col("last_key")), 0).otherwise(1)).over(
            by_pid.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    s = s.withColumn(
        "tail_sum",
        F.sum("tail").over(Window.partitionBy("run_id").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)),
    )
    continued = F.col("prev_last_key").eqNullSafe(F.col("first_key"))
    carries = s.select(
        F.col(_PID).alias("__cpid"),
        F.col("first_key").alias("__first_key"),
        F.when(continued, F.lag("tail_sum").over(by_pid)).otherwise(F.lit(0)).alias("__carry"),
        F.when(continued, F.lag("last_lag").over(by_pid)).alias("__carry_lag"),
    )

    # The carry table has one row per partition: broadcasting it is bounded
    # by the partition count chosen above.
    joined = numbered.join(F.broadcast(carries), numbered[_PID] == carries["__cpid"], "left")
    first_run = key_struct.eqNullSafe(F.col("__first_key"))
    start = F.col(_BEFORE) + F.when(first_run, F.col("__carry")).otherwise(F.lit(0)) + F.lit(1)
    prevs = [
        F.when(first_run & (F.col(_BEFORE) == 0), F.col("__carry_lag").getField(c))
        .otherwise(F.col(_PREV + c))
        .alias(_PREV + c)
        for c in lag
    ]
    starts = joined.select(*cols, F.col(_MULT), start.alias("__start"), *prevs)
    return _expand(starts, cols, rn, lag)


def expand_counts(df: DataFrame, count: str, first: int, rn: str) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times, numbered ``first``,
    ``first + 1``, ... in ``rn``; the ``count`` column is dropped. Large
    counts are expanded in chunks spread over tasks."""
    cols = [c for c in df.columns if c != count]
    starts = df.select(*cols, F.col(count).cast("long").alias(_MULT), F.lit(first).cast("long").alias("__start"))
    return _expand(starts.where(F.col(_MULT) > 0), cols, rn, [])


def _expand(starts: DataFrame, cols: Sequence[str], rn: str, lag: Sequence[str]) -> DataFrame:
    """Each distinct row back into its copies, numbered from ``__start``.
    Copy 1 keeps the carried previous values; later copies follow a copy
    of themselves, so their previous values are their own."""
    small = starts.where(F.col(_MULT) <= EXPAND_CHUNK).withColumn(
        "__i", F.explode(F.sequence(F.lit(0).cast("long"), F.col(_MULT) - 1))
    )
    big = (
        starts.where(F.col(_MULT) > EXPAND_CHUNK)
        .withColumn(
            "__chunk",
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(_MULT) - 1) / EXPAND_CHUNK).cast("long"))),
        )
        .repartition(*cols, "__start", "__chunk")
        .withColumn(
            "__i",
            F.explode(
                F.sequence(
                    F.col("__chunk") * EXPAND_CHUNK,
                    F.least(F.col(_MULT), (F.col("__chunk") + 1) * EXPAND_CHUNK) - 1,
                )
            ),
        )
        .drop("__chunk")
    )
    out = small.unionByName(big)
    prevs = [F.when(F.col("__i") == 0, F.col(_PREV + c)).otherwise(F.col(c)).alias("prev_" + c) for c in lag]
    return out.select(*cols, (F.col("__start") + F.col("__i")).alias(rn), *prevs)
