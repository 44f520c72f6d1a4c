"""The nightly job: merge new deliveries, store the cleaned result, and report
what the deliveries changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachboard.model import OPEN_STATUSES, Model
from breachboard.operators import cleaning, feed
from breachboard.plans.ingest import ingest_feed_batch
from breachboard.plans.snapshot import read_snapshot, write_clean_model


def nightly_refresh(
    spark: SparkSession,
    raw_target: DataFrame,
    before: Model,
    lines: DataFrame,
    location: str,
    parts: int | None = None,
) -> DataFrame:
    """Merge delivered ``lines`` into ``raw_target`` (one row per incident, dealt by
    id in ``parts`` partitions if given) and report the change against ``before``,
    the cleaned model so far.

    Writes under ``location``, which is new in each run, so the earlier
    snapshot stays readable whatever happens: ``feed`` (valid and malformed
    lines) and ``snapshot`` (the cleaned model after the merge). The report
    reads that stored snapshot.
    """
    base = location.rstrip("/")
    valid = ingest_feed_batch(spark, lines, f"{base}/feed")
    merged = cleaning.clean_incidents(feed.merge_into(raw_target, valid, parts), deduplicated=True)
    write_clean_model(before.with_(incidents=merged), f"{base}/snapshot")
    return changes_by_sector(before, read_snapshot(spark, f"{base}/snapshot"))


def sector_figures(m: Model) -> DataFrame:
    """Incidents, loss and open loss by sector; incidents of no known
    organisation come under NULL. Totals by organisation are joined, not rows."""
    loss = F.col("financial_loss_ngn")
    by_org = m.incidents.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(loss).alias("loss"),
        F.sum(F.when(F.col("status").isin(*OPEN_STATUSES), loss)).alias("open_loss"),
    )
    return (
        by_org.join(m.organizations.select("org_id", "sector"), "org_id", "left")
        .groupBy("sector")
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("loss").cast("decimal(28,2)").alias("loss"),
            F.sum("open_loss").cast("decimal(28,2)").alias("open_loss"),
        )
    )


def changes_by_sector(before: Model, after: Model) -> DataFrame:
    """Each sector's figures before and after, for sectors that occur in either."""
    old, new = sector_figures(before).alias("old"), sector_figures(after).alias("new")
    pairs = old.join(new, F.col("old.sector").eqNullSafe(F.col("new.sector")), "full")
    return pairs.select(
        F.coalesce("old.sector", "new.sector").alias("sector"),
        *(
            F.coalesce(f"{side}.incidents", F.lit(0)).cast("long").alias(f"incidents_{name}")
            for side, name in (("old", "before"), ("new", "after"))
        ),
        F.col("old.loss").alias("loss_before"),
        F.col("new.loss").alias("loss_after"),
        F.col("old.open_loss").alias("open_loss_before"),
        F.col("new.open_loss").alias("open_loss_after"),
    )
