"""One-pass, bounded-memory answers for very large fact tables.

Each operator keeps a fixed-size summary per group or per task (a quantile
sketch, a HyperLogLog register set, a table of heavy-hitter counters) and
merges summaries across executors, so memory does not grow with the number of
incidents and a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachboard.model import Model

LOSS = "financial_loss_ngn"


def approx_loss_quantiles_by_sector(
    m: Model, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate loss quantiles per sector with an exact count of values.

    ``percentile_approx`` keeps a mergeable sketch per sector whose rank error
    is at most ``n / accuracy``; partial sketches are combined after the
    shuffle, so each sector's memory is fixed whatever its size.
    """
    rows = m.incidents.where(F.col(LOSS).isNotNull()).select("org_id", LOSS).join(
        m.organizations.select("org_id", "sector"), "org_id"
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = rows.groupBy("sector").agg(
        F.count(LOSS).alias("n_values"),
        F.percentile_approx(F.col(LOSS).cast("double"), qs, accuracy).alias("q"),
    )
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return agg.select(
        "sector", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_orgs_by_sector_year(m: Model, rsd: float = 0.01) -> DataFrame:
    """Incidents (exact) and distinct victim organisations (HyperLogLog, about
    ``rsd`` relative standard error) per sector and year. The fact table is
    first reduced to one row per (organisation, year)."""
    per = m.incidents.groupBy("org_id", F.year("incident_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n")
    )
    j = per.join(m.organizations.select("org_id", "sector"), "org_id")
    return j.groupBy("sector", "year").agg(
        F.sum("n").cast("long").alias("incident_count"),
        F.approx_count_distinct("org_id", rsd).alias("approx_orgs"),
    ).select("sector", F.col("year").cast("int"), "incident_count", "approx_orgs")


def _misra_gries(counters: int):
    """Per-task heavy-hitter summary over an iterator of Arrow batches.

    Keeps at most ``counters`` (value, count) pairs. When a batch's exact
    counts are merged in and the table grows past that size, every count is
    lowered by the (counters + 1)-th largest and non-positive ones are
    dropped. Each count then undercounts by at most n / (counters + 1) for a
    task of n rows. The task also reports its row count (value NULL).
    Defined as a closure so executors need nothing but pandas to run it.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf["value"].dropna().astype("int64").value_counts()
            table = table.add(counts, fill_value=0).astype("int64")
            if len(table) > counters:
                cut = table.nlargest(counters + 1).iloc[-1]
                table = table - cut
                table = table[table > 0]
        out = pd.DataFrame({"value": table.index.astype("int64"), "n": table.values.astype("int64")})
        out["value"] = out["value"].astype("Int64")
        total = pd.DataFrame({"value": pd.array([None], dtype="Int64"), "n": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def frequent_values(df: DataFrame, column: str, support: float = 0.01, counters: int = 1999) -> DataFrame:
    """Values holding at least ``support`` of all rows (NULLs count in the
    total but are never reported), with estimated counts.

    One pass: each task builds a Misra-Gries summary, summaries are summed by
    value across tasks, and the total row count rides along. Estimates
    undercount by at most N / (counters + 1), so reporting estimates of at
    least (support - 1 / (counters + 1)) x N returns every value whose true
    share reaches ``support`` and none whose share is below
    support - 1 / (counters + 1).
    """
    eps = 1.0 / (counters + 1)
    summaries = df.select(F.col(column).cast("long").alias("value")).mapInPandas(
        _misra_gries(counters), "value long, n long"
    )
    total = summaries.where(F.col("value").isNull()).agg(F.sum("n")).scalar()
    est = summaries.where(F.col("value").isNotNull()).groupBy("value").agg(F.sum("n").alias("est_count"))
    return est.where(F.col("est_count") >= (F.lit(support - eps) * total)).select(
        F.col("value").alias(column), F.col("est_count").cast("long")
    )


def approx_frequent_targets(m: Model, support: float = 0.01) -> DataFrame:
    """Organisations behind at least ``support`` of all incidents."""
    return frequent_values(m.incidents, "org_id", support)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    seeded hash of ``key``: the same rows are kept on every run and under any
    partitioning, and the filter runs before any join or shuffle."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(u < F.lit(int(fraction * scale)))


def sampled_total_loss_estimate(m: Model, fraction: float = 0.05, seed: int = 20240101) -> DataFrame:
    """Per sector, the sampled incidents and the sum of their losses scaled up
    by ``1 / fraction``; the sample is drawn before the join."""
    sample = hash_sample(m.incidents.select("incident_id", "org_id", LOSS), "incident_id", fraction, seed)
    j = sample.join(m.organizations.select("org_id", "sector"), "org_id")
    return j.groupBy("sector").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        (F.sum(F.col(LOSS).cast("double")) / F.lit(fraction)).alias("est_loss"),
    )
