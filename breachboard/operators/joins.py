"""Join helpers that keep the fact table from being shuffled when it need not
be.

Two rules drive every report:

* A dimension is broadcast only after its row count is proven to be within a
  bound (a ``limit(n + 1).count()`` probe reads at most ``n + 1`` rows).
  Beyond the bound the join is left to Spark, which shuffles both sides and
  lets adaptive execution split skewed partitions.
* Decomposable measures (counts, sums) are aggregated to the join key before
  joining, so only partial aggregates cross the network and a key that holds
  a large share of the rows is absorbed by map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachboard.model import SMALL_DIMENSION_MAX_ROWS


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_DIMENSION_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small, else return it
    unchanged so that Spark picks a shuffle join."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
