"""What to expect next: follow-up attacks, time to resolution, and incidents
that are yet to be reported.

Incidents are first counted by day, duration or month. Later steps only see these
counts, whose number depends on the calendar and not on how many incidents there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachboard.functions.dates import month_start, utc_date
from breachboard.model import OPEN_STATUSES, RESOLVED_STATUS, Model
from breachboard.operators.joins import bounded_broadcast

FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2024, 12, 31)
FOLLOW_UP_DAYS = 30
AS_OF = dt.date(2025, 1, 31)


def attack_follow_ons(
    m: Model,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
    within_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Which attack types follow which at the same organisation.

    For each pair of types: incidents of the first type (``starting``), those
    with an incident of the next type up to ``within_days`` days later
    (``followed``) or earlier (``preceded``), and the quotient of the two. The
    same day counts for neither. Only incidents with that many days of data on
    both sides start a pair.

    An organisation has one row a day, so even one with most incidents is a
    window of a few thousand rows.
    """
    types = bounded_broadcast(m.attack_types.select("attack_type_id").distinct())
    days = (
        m.incidents.where(F.col("org_id").isNotNull() & F.col("incident_date").between(first_day, last_day))
        .join(types, "attack_type_id", "left_semi")
        .groupBy("org_id", "incident_date", "attack_type_id")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .groupBy("org_id", F.unix_date("incident_date").alias("day"))
        .agg(F.collect_list(F.struct("attack_type_id", "incidents")).alias("attacks"))
    )
    by_day = Window.partitionBy("org_id").orderBy("day")

    def types_within(first: int, last: int) -> Column:
        near = F.collect_list("attacks.attack_type_id").over(by_day.rangeBetween(first, last))
        return F.array_distinct(F.flatten(near))

    margin = dt.timedelta(within_days)
    starts = (
        days.withColumns({"after": types_within(1, within_days), "before": types_within(-within_days, -1)})
        .where(F.col("day").between(*(F.unix_date(F.lit(d)) for d in (first_day + margin, last_day - margin))))
        .select(F.explode("attacks").alias("attack"), "after", "before")
        .select(F.col("attack.attack_type_id").alias("first_attack_type_id"), "attack.incidents", "after", "before")
    )
    starting = starts.groupBy("first_attack_type_id").agg(F.sum("incidents").alias("starting"))

    def incidents_with(types: str) -> Column:
        found = F.array_contains(types, F.col("next_attack_type_id"))
        return F.sum(F.when(found, F.col("incidents")).otherwise(0))

    return (
        starts.withColumn("next_attack_type_id", F.explode(F.array_union("after", "before")))
        .groupBy("first_attack_type_id", "next_attack_type_id")
        .agg(incidents_with("after").alias("followed"), incidents_with("before").alias("preceded"))
        .join(starting, "first_attack_type_id")
        .select(
            "first_attack_type_id",
            "next_attack_type_id",
            "starting",
            "followed",
            "preceded",
            F.try_divide("followed", "preceded").alias("follow_ratio"),
        )
    )


def resolution_time_curve(m: Model, as_of: dt.date = AS_OF) -> DataFrame:
    """The share of incidents still open after each number of hours, by severity.

    This is the Kaplan-Meier estimate: open incidents count as long as they have
    been open on the day ``as_of``, instead of being ignored or taken as resolved.
    Incidents with another status, or without a usable duration, are left out.
    """
    recorded, open_days = F.col("resolution_time_hours"), F.date_diff(F.lit(as_of), "incident_date")
    resolved = F.col("status") == RESOLVED_STATUS
    hours = F.when(resolved & (recorded >= 0) & (recorded < float("inf")), recorded).when(
        F.col("status").isin(*OPEN_STATUSES) & (open_days >= 0), 24.0 * open_days
    )
    durations = (
        m.incidents.select("severity", hours.alias("hours"), resolved.cast("long").alias("resolved"))
        .where("hours is not null")
        .groupBy("severity", "hours")
        .agg(F.count(F.lit(1)).alias("incidents"), F.sum("resolved").alias("resolved"))
    )
    by_severity = Window.partitionBy("severity")
    at_risk = F.sum("incidents").over(by_severity.orderBy(F.desc("hours")))
    still_open = F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_severity.orderBy("hours"))
    return (
        durations.withColumn("at_risk", at_risk)
        .where("resolved > 0")
        .select("severity", "hours", "at_risk", "resolved", still_open.alias("open_share"))
    )


def unreported_incident_estimate(valid: DataFrame, incidents: DataFrame) -> DataFrame:
    """How many incidents of each month there will be once all are reported.

    Counts the delivered incidents that ``incidents`` doesn't hold, each by its
    first valid line. Later months are scaled up by how much earlier months grew at
    the same age (the chain-ladder estimate). Months are counted in UTC.
    """
    def month_number(day: Column) -> Column:
        return 12 * F.year(day) + F.month(day)

    first_line = F.min_by(
        F.struct("incident_date", "received_at"), F.struct("received_at", "file_name", "line_no")
    )
    received = month_number(utc_date("first.received_at"))
    reported = (
        valid.join(incidents.select("incident_id"), "incident_id", "left_anti")
        .groupBy("incident_id")
        .agg(first_line.alias("first"), F.max("received_at").alias("last_received"))
        .select(
            month_start("first.incident_date").alias("incident_month"),
            F.greatest(received - month_number(F.col("first.incident_date")), F.lit(0)).alias("delay"),
            month_number(utc_date("last_received")).alias("last_month"),
        )
        .groupBy("incident_month", "delay")
        .agg(F.count(F.lit(1)).alias("incidents"), F.max("last_month").alias("last_month"))
    )
    latest = F.max("last_month").over(Window.partitionBy())
    age = F.greatest(F.col("latest") - month_number(F.col("incident_month")), F.lit(0))
    months = (
        reported.withColumn("latest", latest)
        .groupBy("incident_month", age.alias("age"))
        .agg(F.sum("incidents").alias("reported"), F.collect_list(F.struct("delay", "incidents")).alias("delays"))
    )

    def reported_by(delay: Column) -> Column:
        counted = F.filter("delays", lambda d: d["delay"] <= delay)
        return F.aggregate(counted, F.lit(0).cast("long"), lambda total, d: total + d["incidents"])

    growth = (
        months.where("age > 0")
        .withColumn("delay", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))
        .groupBy("delay")
        .agg(F.sum(reported_by(F.col("delay"))).alias("before"), F.sum(reported_by(F.col("delay") + 1)).alias("after"))
        .select(
            F.col("delay").alias("age"),
            F.product(F.coalesce(F.try_divide("after", "before"), F.lit(1.0)))
            .over(Window.orderBy(F.desc("delay")))
            .alias("growth"),
        )
    )
    return months.join(growth, "age", "left").select(
        "incident_month", "reported", (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("expected")
    )
