"""Physical plans: no Python in report plans, no cartesian products, and
aggregation before the shuffle."""

import pytest

from breachboard import jobs

REPORTS = [
    "loss_share_by_status", "top_resolving_teams", "most_affected_orgs", "sector_loss_vs_average",
    "attack_loss_growth", "peak_month_per_year", "persistent_targets", "unrecovered_exposure",
    "overloaded_cities", "flat_incidents", "kpi_summary", "kpi_rates", "pivot_summary",
    "loss_share_within_sector", "sector_year_severity_rollup", "org_incident_intervals",
    "loss_outliers_by_attack", "ingest_incident_feed", "feed_delivery_audit",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_reports_pre_aggregate_before_joining(spark, data_dir):
    plan = plan_of(jobs.unrecovered_exposure(spark, str(data_dir / "sf0.001")))
    join = plan.index("Join")
    assert "partial_sum(financial_loss_ngn" in plan[join:]  # below the join, so before it


def test_scan_prunes_columns(spark, data_dir):
    plan = plan_of(jobs.check_foreign_keys(spark, str(data_dir / "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "incidents" in line]
    assert scans and all("financial_loss_ngn" not in s for s in scans)
