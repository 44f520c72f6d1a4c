"""Named queries: one callable per query, taking ``(spark, root)``.

``root`` is a folder holding the Parquet tables ``incidents``,
``organizations``, ``attack_types``, ``response_teams`` and ``incident_feed``.
Checks and cleaning steps read the raw tables. Reports read cleaned tables,
which the first report of a session stores and later ones share. All return a
lazy DataFrame; jobs that must persist something (a snapshot, an extract, a
model) write it under the session's shared folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from breachboard.model import INCIDENT_COLUMNS, Model
from breachboard.operators import (
    analytics,
    anonymous,
    cleaning,
    models,
    organizations,
    outlook,
    planning,
    quality,
    reports,
    sketches,
)
from breachboard.operators import feed as feed_ops
from breachboard.plans import extract as extract_plan
from breachboard.plans import loss_model, nightly
from breachboard.plans import snapshot as snapshot_plan
from breachboard.plans import suite as suite_plan
from breachboard.plans.ingest import ingest_feed_batch
from breachboard.plans.merge import (
    MergeResult,
    merge_feed_snapshot,
    refresh_year_totals,
    touched_years,
    write_year_totals,
    year_totals,
)
from breachboard.sources.feed import ingest_feed
from breachboard.sources.tables import read_feed, read_model
from breachboard.sources.workspace import new_location

NUMERIC_MEASURES = ["financial_loss_ngn", "affected_users", "resolution_time_hours"]


def raw_model(spark: SparkSession, root: str) -> Model:
    return read_model(spark, root)


def cleaned_model(spark: SparkSession, root: str) -> Model:
    """The cleaned model every report is defined over: one row per incident,
    status, severity, sector and city standardised; no filling or repair.
    Cleaned once in a session, then read from where it is stored."""
    return snapshot_plan.read_snapshot(spark, snapshot_plan.stored_clean_model(spark, root))


# Integrity and duplicates -------------------------------------------------


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(raw_model(spark, root))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.find_duplicates(raw_model(spark, root).incidents)


def deduplicate(spark: SparkSession, root: str) -> DataFrame:
    return quality.deduplicate(raw_model(spark, root).incidents)


def dimension_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.dimension_duplicate_audit(raw_model(spark, root))


def missing_value_audit(spark: SparkSession, root: str) -> DataFrame:
    m = raw_model(spark, root)
    return quality.missing_value_audit(
        {
            "incidents": m.incidents,
            "organizations": m.organizations,
            "attack_types": m.attack_types,
            "response_teams": m.response_teams,
        }
    )


def profile_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_columns(raw_model(spark, root).incidents, NUMERIC_MEASURES)


def distinct_raw_categories(spark: SparkSession, root: str) -> DataFrame:
    m = raw_model(spark, root)
    return quality.distinct_values(m.organizations, "organizations", ["city", "sector"]).unionByName(
        quality.distinct_values(m.incidents, "incidents", ["status", "severity"])
    )


def preview_incidents(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    return quality.preview(raw_model(spark, root).incidents, n, INCIDENT_COLUMNS)


def quarantine_invalid_incidents(spark: SparkSession, root: str) -> DataFrame:
    clean = cleaned_model(spark, root)
    return quality.quarantine_invalid_incidents(clean, clean.incidents)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_summary(raw_model(spark, root), cleaned_model(spark, root).incidents)


def namesake_organizations(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesake_organizations(
        raw_model(spark, root), cleaned_model(spark, root).incidents
    )


# Cleaning steps ----------------------------------------------------------


def standardize_sector(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.standardize_sector(raw_model(spark, root).organizations)


def trim_city(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.trim_city(raw_model(spark, root).organizations)


def sentence_case_city(spark: SparkSession, root: str) -> DataFrame:
    return raw_model(spark, root).organizations.transform(cleaning.trim_city).transform(
        cleaning.sentence_case_city
    )


def repair_city(spark: SparkSession, root: str) -> DataFrame:
    return (
        raw_model(spark, root)
        .organizations.transform(cleaning.trim_city)
        .transform(cleaning.sentence_case_city)
        .transform(cleaning.repair_city)
    )


def _deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return quality.deduplicate(raw_model(spark, root).incidents)


def sentence_case_status(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sentence_case_status(_deduplicated(spark, root)).select("incident_id", "status")


def repair_status(spark: SparkSession, root: str) -> DataFrame:
    return (
        _deduplicated(spark, root)
        .transform(cleaning.sentence_case_status)
        .transform(cleaning.repair_status)
        .select("incident_id", "status")
    )


def sentence_case_severity(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sentence_case_severity(_deduplicated(spark, root)).select(
        "incident_id", "severity"
    )


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    inc = cleaned_model(spark, root).incidents
    return cleaning.fill_missing(inc, ["financial_loss_ngn", "affected_users"]).select(
        "incident_id", "financial_loss_ngn", "affected_users"
    )


def repair_negative(spark: SparkSession, root: str, policy: str = "abs") -> DataFrame:
    inc = cleaned_model(spark, root).incidents
    return cleaning.repair_negative(inc, "resolution_time_hours", policy).select(
        "incident_id", "resolution_time_hours"
    )


# Research questions and KPIs ----------------------------------------------


def loss_share_by_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.loss_share_by_status(cleaned_model(spark, root))


def top_resolving_teams(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_resolving_teams(cleaned_model(spark, root))


def most_affected_orgs(spark: SparkSession, root: str) -> DataFrame:
    return reports.most_affected_orgs(cleaned_model(spark, root))


def sector_loss_vs_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.sector_loss_vs_average(cleaned_model(spark, root))


def attack_loss_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.attack_loss_growth(cleaned_model(spark, root))


def peak_month_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_month_per_year(cleaned_model(spark, root))


def peak_month_consistency(spark: SparkSession, root: str) -> DataFrame:
    return reports.peak_month_consistency(reports.peak_month_per_year(cleaned_model(spark, root)))


def persistent_targets(spark: SparkSession, root: str) -> DataFrame:
    return reports.persistent_targets(cleaned_model(spark, root))


def unrecovered_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.unrecovered_exposure(cleaned_model(spark, root))


def overloaded_cities(spark: SparkSession, root: str) -> DataFrame:
    return reports.overloaded_cities(cleaned_model(spark, root))


def flat_incidents(spark: SparkSession, root: str) -> DataFrame:
    return reports.flat_incidents(cleaned_model(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(cleaned_model(spark, root))


def kpi_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_rates(cleaned_model(spark, root))


def pivot_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.pivot_summary(reports.flat_incidents(cleaned_model(spark, root)))


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    return reports.key_findings(cleaned_model(spark, root))


# Further analyses -------------------------------------------------------


def incidents_between_dates(
    spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2023-12-31"
) -> DataFrame:
    stored = snapshot_plan.stored_clean_model(spark, root)
    years = (int(start[:4]), int(end[:4]))
    return analytics.incidents_between_dates(
        snapshot_plan.read_snapshot(spark, stored, years), start, end
    )


def loss_share_within_sector(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loss_share_within_sector(cleaned_model(spark, root))


def yoy_loss_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.yoy_loss_change(cleaned_model(spark, root))


def attack_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.attack_growth_ranking(cleaned_model(spark, root))


def severity_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.severity_mismatch_audit(cleaned_model(spark, root))


def monthly_loss_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_loss_trend(cleaned_model(spark, root))


def sector_year_severity_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sector_year_severity_rollup(cleaned_model(spark, root))


def city_loss_exposure(spark: SparkSession, root: str) -> DataFrame:
    return analytics.city_loss_exposure(cleaned_model(spark, root))


def team_resolution_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_resolution_time_stats(cleaned_model(spark, root))


def open_backlog_by_team(spark: SparkSession, root: str, as_of: str = "2025-01-31") -> DataFrame:
    return analytics.open_backlog_by_team(cleaned_model(spark, root), as_of)


def org_incident_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.org_incident_intervals(cleaned_model(spark, root))


def weekday_incident_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekday_incident_profile(cleaned_model(spark, root))


def attack_mix_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return analytics.attack_mix_by_sector(cleaned_model(spark, root))


def resolution_rate_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return analytics.resolution_rate_by_sector(cleaned_model(spark, root))


def loss_outliers_by_attack(spark: SparkSession, root: str) -> DataFrame:
    return analytics.loss_outliers_by_attack(cleaned_model(spark, root))


# Incident feed --------------------------------------------------------------


def _valid_feed(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(read_feed(spark, root)).valid


def _merge_feed(spark: SparkSession, root: str, location: str) -> MergeResult:
    """Merge the feed into the deduplicated incidents, which stay where
    deduplication has dealt them."""
    parts = quality.parts_by_key(raw_model(spark, root).incidents)
    return merge_feed_snapshot(spark, _deduplicated(spark, root), _valid_feed(spark, root), location, parts)


def ingest_incident_feed(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed_batch(spark, read_feed(spark, root), new_location(spark, "feed-ingest"))


def feed_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.feed_delivery_audit(read_feed(spark, root), raw_model(spark, root).incidents)


def merge_feed_into_incidents(spark: SparkSession, root: str) -> DataFrame:
    return _merge_feed(spark, root, new_location(spark, "merged")).merged


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.late_arrival_report(_valid_feed(spark, root))


def incident_status_history(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.incident_status_history(
        _valid_feed(spark, root), cleaned_model(spark, root).incidents
    )


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    state = feed_ops.incident_state(_valid_feed(spark, root))
    return feed_ops.status_transitions(cleaned_model(spark, root).incidents, state)


def incremental_year_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store per-year totals of the deduplicated incidents, merge the feed,
    then recompute and overwrite only the years the merge touched."""
    base = new_location(spark, "year-totals")
    before = f"{base}/incidents"
    snapshot_plan.write_incidents_by_year(_deduplicated(spark, root), before)
    target = snapshot_plan.read_incidents_by_year(spark, before)
    totals_path = f"{base}/totals"
    write_year_totals(year_totals(target), totals_path)
    parts = quality.parts_by_key(target)
    dealt = quality.deal_by_key(target, ["incident_id"], parts)
    merged = merge_feed_snapshot(spark, dealt, _valid_feed(spark, root), f"{base}/merged", parts)
    years = touched_years(spark, merged.location)
    return refresh_year_totals(spark, merged.location, years, totals_path)


# Durable outputs ------------------------------------------------------------


def build_clean_snapshot(spark: SparkSession, root: str) -> DataFrame:
    snap = snapshot_plan.build_clean_snapshot(spark, raw_model(spark, root), new_location(spark, "snapshot"))
    return snap.model.incidents


def publish_dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_plan.publish_dashboard_extract(
        spark, cleaned_model(spark, root), new_location(spark, "dashboard-extract")
    )


def publish_dashboard_changes(spark: SparkSession, root: str) -> DataFrame:
    """What merging the feed changes in the flat view, as an extract of its own."""
    base = new_location(spark, "dashboard-changes")
    _merge_feed(spark, root, f"{base}/merged")
    touched = spark.read.parquet(f"{base}/merged/incidents").where("change <> 'unchanged'")
    replaced = touched.where("change = 'replaced'").select("previous.*")
    old, new = (
        cleaning.clean_incidents(rows, deduplicated=True) for rows in (replaced, touched.select(*INCIDENT_COLUMNS))
    )
    before = cleaning.clean_model(raw_model(spark, root)).with_(incidents=old)
    return extract_plan.publish_dashboard_changes(spark, before, new, base)


def publish_anonymous_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents as open data, with the number of those held back beside them."""
    base = new_location(spark, "open-data")
    clean = cleaned_model(spark, root)
    unified = organizations.unify_organizations(clean.organizations)
    held_back = Observation()
    rows = anonymous.anonymous_incidents(clean, unified).observe(
        held_back, F.count_if(F.col("detail").isNull()).alias("held_back")
    )
    rows.where("detail is not null").write.parquet(f"{base}/incidents")
    spark.createDataFrame([held_back.get], "held_back long").write.parquet(f"{base}/held_back")
    return spark.read.parquet(f"{base}/incidents")


def incident_report_suite(spark: SparkSession, root: str) -> DataFrame:
    return suite_plan.run_report_suite(spark, raw_model(spark, root), new_location(spark, "report-suite"))


# Sketches and models --------------------------------------------------------


def approx_loss_quantiles_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_loss_quantiles_by_sector(cleaned_model(spark, root))


def approx_distinct_orgs_by_sector_year(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_orgs_by_sector_year(cleaned_model(spark, root))


def approx_frequent_targets(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_frequent_targets(cleaned_model(spark, root))


def sampled_total_loss_estimate(spark: SparkSession, root: str) -> DataFrame:
    return sketches.sampled_total_loss_estimate(cleaned_model(spark, root))


def org_risk_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.org_risk_segments(cleaned_model(spark, root))


def loss_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the loss model, save it for scoring new incidents, store the
    held-out error beside the median baseline, and return the held-out
    predictions."""
    state = snapshot_plan.source_state(spark, root)
    return loss_model.publish_loss_model(spark, cleaned_model(spark, root), state)


def score_delivered_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Expected loss of every incident that the feed reports, by the saved loss
    model; its error beside that of the median is stored with the scores. A
    model is only trained if none is stored for the present tables."""
    base = new_location(spark, "loss-scores")
    clean = cleaned_model(spark, root)
    state = snapshot_plan.source_state(spark, root)
    saved = loss_model.find_loss_model(spark, state)
    if saved is None:
        loss_model.publish_loss_model(spark, clean, state)
        saved = loss_model.find_loss_model(spark, state)
    delivered = feed_ops.incident_state(_valid_feed(spark, root))
    incidents = cleaning.clean_incidents(delivered, deduplicated=True)
    models.score_incidents(saved.load(), clean.with_(incidents=incidents)).write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    known = quality.rows_of_known_keys(scores, clean.incidents, "incident_id")
    if saved.training_median is not None:
        models.scoring_error(known, saved.training_median).write.parquet(f"{base}/scoring_error")
    return scores


# Planning and upkeep ---------------------------------------------------------


def forecast_monthly_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Expected incidents by month of 2024 and 2025. The error for 2024 is
    stored beside that of repeating the counts of 2023."""
    base = new_location(spark, "forecast")
    planning.forecast_monthly_incidents(cleaned_model(spark, root)).write.parquet(f"{base}/months")
    months = spark.read.parquet(f"{base}/months")
    planning.forecast_error(months).write.parquet(f"{base}/error")
    return months.drop("year_before")


def team_deployment_plan(spark: SparkSession, root: str, new_teams: int = 20) -> DataFrame:
    return planning.team_deployment_plan(cleaned_model(spark, root), new_teams)


def unify_organizations(spark: SparkSession, root: str) -> DataFrame:
    """Organisations with the smallest id of the same name and their own number
    of incidents. Stores the deduplicated incidents under the unified ids, with the
    id each was recorded under as ``recorded_org_id``, by which they are counted."""
    base = new_location(spark, "unified")
    raw = raw_model(spark, root)
    organizations.unify_organizations(raw.organizations).write.parquet(f"{base}/organizations")
    unified = spark.read.parquet(f"{base}/organizations")
    incidents = quality.deduplicate(raw.incidents).withColumn("recorded_org_id", F.col("org_id"))
    snapshot_plan.write_incidents_by_year(
        organizations.with_unified_ids(incidents, unified), f"{base}/incidents"
    )
    stored = spark.read.parquet(f"{base}/incidents")
    counts = stored.groupBy(F.col("recorded_org_id").alias("org_id")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return unified.join(counts, "org_id", "left").withColumn(
        "incidents", F.coalesce("incidents", F.lit(0)).cast("long")
    )


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    return nightly.nightly_refresh(
        spark,
        _deduplicated(spark, root),
        cleaned_model(spark, root),
        read_feed(spark, root),
        new_location(spark, "nightly"),
        quality.parts_by_key(raw_model(spark, root).incidents),
    )


def sector_attack_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sector_attack_trend(cleaned_model(spark, root))


def repeat_victim_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_victim_rate(cleaned_model(spark, root))


def affected_users_per_loss(spark: SparkSession, root: str) -> DataFrame:
    return analytics.affected_users_per_loss(cleaned_model(spark, root))


def org_loss_concentration(spark: SparkSession, root: str) -> DataFrame:
    return analytics.org_loss_concentration(cleaned_model(spark, root))


def team_response_sla(spark: SparkSession, root: str) -> DataFrame:
    return analytics.team_response_sla(cleaned_model(spark, root))


def trace_resent_files(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.trace_resent_files(read_feed(spark, root))


# Outlook -----------------------------------------------------------------------


def attack_follow_ons(spark: SparkSession, root: str) -> DataFrame:
    return outlook.attack_follow_ons(cleaned_model(spark, root))


def resolution_time_curve(spark: SparkSession, root: str) -> DataFrame:
    return outlook.resolution_time_curve(cleaned_model(spark, root))


def unreported_incident_estimate(spark: SparkSession, root: str) -> DataFrame:
    return outlook.unreported_incident_estimate(_valid_feed(spark, root), raw_model(spark, root).incidents)
