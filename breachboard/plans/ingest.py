"""Parse a batch of delivered feed lines into durable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachboard.operators.feed import delivery_counts
from breachboard.sources.feed import ingest_feed


def ingest_feed_batch(spark: SparkSession, feed: DataFrame, location: str) -> DataFrame:
    """Write ``valid`` (typed rows, one per distinct delivered line),
    ``quarantine`` (malformed lines with file, line number, text and reason)
    and ``delivery_counts`` (valid, malformed and skipped lines per file)
    under ``location``; return the valid rows read back."""
    base = location.rstrip("/")
    parsed = ingest_feed(feed)
    parsed.valid.write.mode("errorifexists").parquet(f"{base}/valid")
    parsed.malformed.write.mode("errorifexists").parquet(f"{base}/quarantine")
    delivery_counts(parsed.lines).write.mode("errorifexists").parquet(f"{base}/delivery_counts")
    return spark.read.parquet(f"{base}/valid")
