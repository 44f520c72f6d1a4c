"""Run every research question and KPI over one cleaned snapshot.

The raw model is cleaned and written once; each report then reads the
snapshot (column pruning and partition pruning apply) and writes its result
as its own table under the output location. The returned index lists each
table with its row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from breachboard.model import Model
from breachboard.operators import analytics, reports
from breachboard.plans.snapshot import build_clean_snapshot

REPORTS: dict[str, Callable[[Model], DataFrame]] = {
    "loss_share_by_status": reports.loss_share_by_status,
    "top_resolving_teams": reports.top_resolving_teams,
    "most_affected_orgs": reports.most_affected_orgs,
    "sector_loss_vs_average": reports.sector_loss_vs_average,
    "attack_loss_growth": reports.attack_loss_growth,
    "peak_month_per_year": reports.peak_month_per_year,
    "persistent_targets": reports.persistent_targets,
    "unrecovered_exposure": reports.unrecovered_exposure,
    "overloaded_cities": reports.overloaded_cities,
    "kpi_summary": reports.kpi_summary,
    "kpi_rates": reports.kpi_rates,
    "key_findings": reports.key_findings,
    "monthly_loss_trend": analytics.monthly_loss_trend,
    "yoy_loss_change": analytics.yoy_loss_change,
}


def run_report_suite(spark: SparkSession, raw: Model, location: str) -> DataFrame:
    """Clean once into ``location/snapshot``, then write each report to
    ``location/reports/<name>``. Returns (report, rows) for every table."""
    base = location.rstrip("/")
    snap = build_clean_snapshot(spark, raw, f"{base}/snapshot")
    index = []
    for name, report in REPORTS.items():
        path = f"{base}/reports/{name}"
        report(snap.model).write.mode("errorifexists").parquet(path)
        index.append((name, path))
    parts = [
        spark.read.parquet(path).groupBy().count().selectExpr(f"'{name}' AS report", f"'{path}' AS location", "count AS rows")
        for name, path in index
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
