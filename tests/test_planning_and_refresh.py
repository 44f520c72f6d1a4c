"""Planning, organisation names, delivered losses, the nightly job and the
cleaned tables that reports share. Small rows here are made up for the tests."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from breachboard import jobs
from breachboard.model import INCIDENTS_SCHEMA
from breachboard.operators import cleaning, organizations, planning, quality
from breachboard.plans import snapshot, suite
from breachboard.sources.feed import ingest_feed
from breachboard.sources.tables import read_feed, read_model, scan_table
from breachboard.sources.workspace import new_location
from tests.fixtures import incident, make_model
from tests.rowcompare import diff_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_share_one_cleaning_pass(spark, data_dir):
    root = str(data_dir / "sf0.001")
    assert snapshot.stored_clean_model(spark, root) == snapshot.stored_clean_model(spark, root)
    scan = next(x for x in plan_of(jobs.kpi_rates(spark, root)).splitlines() if "FileScan" in x)
    assert "ReadSchema: struct<status:string,financial_loss_ngn:decimal(18,2)>" in scan
    assert "year" in plan_of(jobs.incidents_between_dates(spark, root)).split("PartitionFilters: [")[1].split("]")[0]


def test_changed_files_are_cleaned_anew(spark, data_dir):
    root = new_location(spark, "t-changed")
    model = read_model(spark, str(data_dir / "sf0.001"))
    for name in snapshot.DIMENSIONS:
        getattr(model, name).write.parquet(f"{root}/{name}.parquet")
    for rows in (3, 5, 0):
        few = spark.createDataFrame([tuple(incident(k)) for k in range(rows)], INCIDENTS_SCHEMA)
        few.write.mode("overwrite").parquet(f"{root}/incidents.parquet")
        assert jobs.cleaned_model(spark, root).incidents.count() == rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_teams_go_to_the_most_loaded_city_each_time(spark, data_dir, folder):
    plan = jobs.team_deployment_plan(spark, str(data_dir / folder)).collect()
    added = dict.fromkeys((r.city for r in plan), 0)
    for _ in range(20):
        chosen = min(plan, key=lambda r: (-r.incidents / (r.teams + added[r.city]), r.city.encode()))
        added[chosen.city] += 1
    assert {r.city: r.added_teams for r in plan} == added


def test_forecast_uses_earlier_years_only(spark):
    def rows(last_year):
        days = [(y, m) for y in range(2021, last_year + 1) for m in range(1, 13) for _ in range((y - 2020) * m)]
        return [incident(k, date=f"{y}-{m:02}-01") for k, (y, m) in enumerate(days)]

    def forecasts(last_year):
        found = planning.forecast_monthly_incidents(make_model(spark, rows(last_year))).collect()
        assert len(found) == 24
        return {r.month_start: r.forecast for r in found if r.month_start.year == 2024}

    # Totals of 78, 156 and 234 grow by 78 a year; months keep their shares.
    assert forecasts(2024) == forecasts(2023)
    assert forecasts(2023) == pytest.approx({dt.date(2024, m, 1): 4 * m for m in range(1, 13)})
    nothing = planning.forecast_monthly_incidents(make_model(spark, [])).collect()
    assert [r.forecast for r in nothing] == [0.0] * 24


def test_organisation_names_are_unified(spark):
    accented = "Ọlá Bank"
    names = [
        (7, accented), (3, unicodedata.normalize("NFD", accented).upper()), (9, f" {accented}\t "),
        (4, "Ola Bank"), (5, ""), (6, " "), (8, None), (2, "Ola  Bank."),
    ]
    unified = organizations.unify_organizations(spark.createDataFrame(names, "org_id long, org_name string"))
    found = {r.org_id: r.unified_org_id for r in unified.collect()}
    assert found == {7: 3, 3: 3, 9: 3, 4: 4, 5: 5, 6: 6, 8: 8, 2: 2}
    incidents = spark.createDataFrame([(1, 9), (2, 4), (3, None), (4, 99)], "incident_id long, org_id long")
    moved = organizations.with_unified_ids(incidents, unified).collect()
    assert sorted(map(tuple, moved)) == [(1, 3), (2, 4), (3, None), (4, 99)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nightly_report_adds_up(spark, data_dir, folder):
    root = str(data_dir / folder)
    report = jobs.nightly_refresh(spark, root)
    total = report.agg(F.sum("incidents_before"), F.sum("incidents_after"), F.sum("loss_after")).first()
    before = quality.deduplicate(scan_table(spark, root, "incidents"))
    merged = jobs.merge_feed_into_incidents(spark, root)
    assert total[0] == before.count()
    assert total[1:] == tuple(merged.agg(F.count(F.lit(1)), F.sum("financial_loss_ngn")).first())
    assert not diff_rows(report.collect(), jobs.nightly_refresh(spark, root).collect())


def test_every_delivered_incident_gets_an_expected_loss(spark, data_dir):
    root = str(data_dir / "sf0.01")
    scored = jobs.score_delivered_incidents(spark, root)
    delivered = ingest_feed(read_feed(spark, root)).valid.select("incident_id").distinct()
    assert scored.count() == delivered.count()
    assert scored.where("predicted_log10_loss is null or abs(predicted_log10_loss) > 20").count() == 0


def test_forecast_beats_repeating_the_year_before(spark, data_dir):
    months = planning.forecast_monthly_incidents(jobs.cleaned_model(spark, str(data_dir / "sf0.1")))
    assert months.where("year(month_start) = 2024").agg(F.sum("incidents")).first()[0] >= 10_000
    error = planning.forecast_error(months).first()
    assert error.forecast_error <= 0.9 * error.repeat_error


def test_report_suite_stores_every_report(spark):
    index = suite.run_report_suite(spark, make_model(spark), new_location(spark, "t-suite")).collect()
    assert {r.report for r in index} == set(suite.REPORTS)
    stored = {r.report: spark.read.parquet(r.location).collect() for r in index}
    assert {r.report: r.rows for r in index} == {name: len(rows) for name, rows in stored.items()}
    for name in ("loss_share_by_status", "kpi_summary", "monthly_loss_trend"):
        cleaned = cleaning.clean_model(make_model(spark))
        assert not diff_rows(stored[name], suite.REPORTS[name](cleaned).collect())
