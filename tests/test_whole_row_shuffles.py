"""Whole incident rows are shuffled once and sorted only in small parts."""

import datetime as dt

import pytest

from breachboard import jobs
from breachboard.operators import cleaning, organizations, quality
from breachboard.operators.anonymous import anonymous_incidents
from breachboard.operators.reports import flat_incidents
from breachboard.plans import snapshot
from breachboard.sources.workspace import new_location
from tests.fixtures import incident, make_model


def test_rows_are_dealt_before_they_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_SORTED_AT_ONCE", 10)
    rows = spark.range(1000).selectExpr("id % 900 as incident_id", "-id as org_id")
    kept = quality.deduplicate(rows)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("Exchange") :]
    assert kept.rdd.getNumPartitions() == 100
    assert {tuple(r) for r in kept.collect()} == {(i, -i - 900 if i < 100 else -i) for i in range(900)}


def test_storing_by_year_keeps_the_partitions(spark):
    path = new_location(spark, "t-years")
    days = spark.range(0, 40, 1, 4).selectExpr("id as incident_id", "date'2024-12-30' + int(id % 4) as incident_date")
    snapshot.write_incidents_by_year(days, path)
    stored = spark.read.parquet(path)
    assert stored.groupBy("year").count().orderBy("year").collect() == [(2024, 20), (2025, 20)]
    assert len(stored.inputFiles()) == 8


def test_known_keys_are_looked_up_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_SORTED_AT_ONCE", 10)
    rows = spark.createDataFrame([(5, "a"), (5, "b"), (5000, "c"), (None, "d")], "id long, t string")
    found = quality.rows_of_known_keys(rows, spark.range(1000), "id")
    assert found.rdd.getNumPartitions() == 100
    assert sorted(map(tuple, found.collect())) == [(5, "a"), (5, "b")]


def test_unifying_organisations_deduplicates_incidents_once(spark, monkeypatch):
    # Made-up incidents: one is repeated, one has no organisation and one an unknown one.
    model = make_model(
        spark,
        [incident(1, org=1), incident(1, org=1), incident(2, org=2), incident(3, org=2), incident(4, org=None), incident(5, org=99)],
        organizations=[(1, "Acme", None, None), (2, "ACME ", None, None), (3, "Bolt", None, None)],
    )
    calls, base, deduplicate = [], new_location(spark, "t-unified"), quality.deduplicate
    monkeypatch.setattr(jobs, "raw_model", lambda *_: model)
    monkeypatch.setattr(jobs, "cleaned_model", lambda *_: calls.append("cleaned") or cleaning.clean_model(model))
    monkeypatch.setattr(jobs, "new_location", lambda *_: base)
    monkeypatch.setattr(quality, "deduplicate", lambda rows: calls.append("deduplicated") or deduplicate(rows))
    found = jobs.unify_organizations(spark, "")
    assert sorted(map(tuple, found.collect())) == [(1, 1, "Acme", 1), (2, 1, "Acme", 2), (3, 3, "Bolt", 0)]
    assert calls == ["deduplicated"]
    stored = snapshot.read_incidents_by_year(spark, f"{base}/incidents").select("incident_id", "org_id")
    assert sorted(map(tuple, stored.collect())) == [(1, 1), (2, 1), (3, 1), (4, None), (5, 99)]


@pytest.fixture
def only_asked_broadcasts(spark):
    """Spark broadcasts only tables that the code marks for it."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    yield
    spark.conf.set(threshold, before)


def test_unified_ids_leave_incidents_where_they_are(spark, only_asked_broadcasts):
    unified = spark.range(100).selectExpr("id AS org_id", "id - id % 2 AS unified_org_id")
    moved = organizations.with_unified_ids(spark.range(0, 200, 1, 3).selectExpr("id AS org_id"), unified)
    assert "SortMergeJoin" not in moved._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.org_id for r in moved.collect()) == sorted([i - i % 2 for i in range(100)] + [*range(100, 200)])


def small_tables_come_last(rows):
    """Whether no table is broadcast to what a sort merge join shuffles."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" not in plan[plan.index("SortMergeJoin") :]


def test_open_data_shuffles_no_names_of_attacks(spark, only_asked_broadcasts):
    model = make_model(spark)
    unified = organizations.unify_organizations(model.organizations)
    assert small_tables_come_last(anonymous_incidents(model, unified))


def test_flat_view_shuffles_no_texts_of_small_tables(spark, only_asked_broadcasts):
    assert small_tables_come_last(flat_incidents(make_model(spark), view_name=None))
