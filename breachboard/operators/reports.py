"""The research questions, the flat view, the KPIs and the headline findings.

All functions take a cleaned ``Model`` (see ``cleaning.clean_model``).
Output names and column order are fixed; defaults reproduce the original
report constants.

Shape of every plan: the fact table is aggregated to the dimension key it
joins on (partial aggregation on each executor, then a shuffle of one row per
key), the small result is joined to the dimension, and only then regrouped by
names. Reports group by *name*, not id, so namesakes merge. Windows without a
partition column run only on aggregated rows, whose size is bounded by the
number of groups, never by the number of incidents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachboard.functions.dates import month_name, weekday_name
from breachboard.functions.numeric import integer_divide, rounded_percent
from breachboard.model import OPEN_STATUSES, RESOLVED_STATUS, Model
from breachboard.operators.joins import bounded_broadcast

LOSS = "financial_loss_ngn"


def _sum28(c: str | Column) -> Column:
    """Sum of loss sums, kept at the type a single sum of losses has."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("decimal(28,2)")


def is_open(statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    return F.col("status").isin(list(statuses))


def _top(df: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """First k rows by value descending (NULL last), ties by name."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()).limit(k)


def loss_share_by_status(m: Model) -> DataFrame:
    """Each status's percentage of total loss, rounded to 2 places."""
    per_status = m.incidents.groupBy("status").agg(F.sum(LOSS).alias("total_loss"))
    total = per_status.agg(F.sum("total_loss")).scalar()
    return per_status.select(
        "status", rounded_percent(F.col("total_loss"), total).alias("pct_loss")
    )


def top_resolving_teams(m: Model, k: int = 3, status: str = RESOLVED_STATUS) -> DataFrame:
    """Team names with the most incidents of ``status``."""
    per_team = (
        m.incidents.where(F.col("status") == status)
        .groupBy("team_id")
        .agg(F.count("incident_id").alias("n"))
    )
    teams = bounded_broadcast(m.response_teams.select("team_id", "team_name"))
    named = per_team.join(teams, "team_id").groupBy("team_name").agg(
        F.sum("n").cast("long").alias("incident_count")
    )
    return _top(named, "incident_count", "team_name", k)


def most_affected_orgs(m: Model, k: int = 1) -> DataFrame:
    """Organisation names with the largest total of affected users."""
    per_org = m.incidents.groupBy("org_id").agg(F.sum("affected_users").alias("u"))
    named = per_org.join(m.organizations.select("org_id", "org_name"), "org_id").groupBy(
        "org_name"
    ).agg(F.sum("u").cast("long").alias("affected_users"))
    return _top(named, "affected_users", "org_name", k)


def sector_totals(m: Model) -> DataFrame:
    """Loss per cleaned sector (NULL sector is one group)."""
    per_org = m.incidents.groupBy("org_id").agg(F.sum(LOSS).alias("l"))
    return per_org.join(m.organizations.select("org_id", "sector"), "org_id").groupBy(
        "sector"
    ).agg(_sum28("l").alias("total"))


def sector_loss_vs_average(m: Model) -> DataFrame:
    """Each sector's loss against the mean of all sector totals."""
    totals = sector_totals(m)
    avg = totals.agg(F.avg("total")).scalar()
    return totals.select(
        "sector",
        F.round("total", 2).cast("double").alias("fin_loss"),
        avg.cast("double").alias("national_average"),
        F.round(F.col("total") - avg, 2).cast("double").alias("difference"),
        F.when(F.col("total") > avg, "Above Average").otherwise("Below Average").alias("status"),
    ).orderBy(F.col("fin_loss").desc_nulls_last())


def attack_year_loss(m: Model) -> DataFrame:
    """Rounded loss per attack name and incident year (NULL year kept)."""
    per_type = m.incidents.groupBy("attack_type_id", F.year("incident_date").alias("year")).agg(
        F.sum(LOSS).alias("l")
    )
    attacks = bounded_broadcast(m.attack_types.select("attack_type_id", "attack_name"))
    return per_type.join(attacks, "attack_type_id").groupBy("attack_name", "year").agg(
        F.round(_sum28("l"), 2).alias("total_loss")
    )


def attack_loss_growth(m: Model) -> DataFrame:
    """Loss per attack and year, the previous present year's loss, and growth
    from the first to the last present year (NULL year first)."""
    w = Window.partitionBy("attack_name").orderBy(F.col("year").asc_nulls_first())
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ay = attack_year_loss(m)
    first = F.first_value("total_loss").over(full)
    last = F.last_value("total_loss").over(full)
    growth = rounded_percent(last - first, first)
    return ay.select(
        "attack_name",
        F.col("year").cast("int"),
        F.col("total_loss").cast("double"),
        F.lag("total_loss").over(w).cast("double").alias("previous_year"),
        growth.alias("pct_growth_2019_2024"),
    ).orderBy("attack_name", F.col("year").asc_nulls_first())


def peak_month_per_year(m: Model) -> DataFrame:
    """Per year, the month or months with the most incidents (ties kept)."""
    counts = m.incidents.groupBy(
        month_name("incident_date").alias("month"), F.year("incident_date").alias("year")
    ).agg(F.count("incident_id").alias("incident_count"))
    w = Window.partitionBy("year").orderBy(F.col("incident_count").desc())
    return (
        counts.withColumn("rn", F.rank().over(w))
        .where(F.col("rn") == 1)
        .select("month", F.col("year").cast("int"), "incident_count", F.col("rn").cast("int"))
    )


def persistent_targets(m: Model, n_years: int = 6) -> DataFrame:
    """Organisation names hit in exactly ``n_years`` distinct years."""
    per_org_year = m.incidents.groupBy("org_id", F.year("incident_date").alias("year")).agg(
        F.count("incident_id").alias("n")
    )
    named = per_org_year.join(m.organizations.select("org_id", "org_name"), "org_id").groupBy(
        "org_name", "year"
    ).agg(F.sum("n").alias("n"))
    return (
        named.groupBy("org_name")
        .agg(F.count("year").alias("years"), F.sum("n").cast("long").alias("total_incidents"))
        .where(F.col("years") == n_years)
        .select("org_name", "total_incidents")
        .orderBy(F.col("total_incidents").desc(), "org_name")
    )


def unrecovered_exposure(m: Model, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Open loss per sector, its share of the sector's loss, and the rank by
    open amount. One pass over the fact table with conditional sums."""
    open_ = is_open(open_statuses)
    per_org = m.incidents.groupBy("org_id").agg(
        F.sum(LOSS).alias("l"),
        F.sum(F.when(open_, F.col(LOSS))).alias("ol"),
        F.count_if(open_).alias("on"),
    )
    per_sector = (
        per_org.join(m.organizations.select("org_id", "sector"), "org_id")
        .groupBy("sector")
        .agg(
            _sum28("ol").alias("unrecovered_loss"),
            _sum28("l").alias("total_loss"),
            F.sum("on").alias("open_count"),
        )
        .where(F.col("sector").isNotNull() & (F.col("open_count") > 0))
    )
    w = Window.orderBy(F.col("unrecovered_loss").desc_nulls_last())
    return per_sector.select(
        "sector",
        "unrecovered_loss",
        "total_loss",
        rounded_percent("unrecovered_loss", "total_loss").alias("unrecovered_pct"),
        F.rank().over(w).cast("int").alias("f_e_rank"),
    ).orderBy("f_e_rank", "sector")


def overloaded_cities(m: Model) -> DataFrame:
    """Team base cities whose incidents per team exceed the mean incidents
    per team, in truncating integer arithmetic. Incidents are counted per
    team before the join, so the fact table is never shuffled whole."""
    per_team = m.incidents.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count("incident_id").alias("n")
    )
    teams = m.response_teams.select("team_id", "team_name", F.col("base_city").alias("city"))
    groups = (
        teams.join(per_team, "team_id", "left")
        .groupBy("team_name", "city")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("no_of_incidents"))
    )
    mean = groups.agg(F.expr("sum(no_of_incidents) div count(no_of_incidents)")).scalar()
    per_city = groups.groupBy("city").agg(
        F.count("team_name").alias("team_count"), F.sum("no_of_incidents").alias("incidents")
    )
    return (
        per_city.select(
            "city",
            F.col("team_count").cast("long"),
            integer_divide("incidents", "team_count").cast("long").alias("proportion"),
        )
        .where(F.col("proportion") > mean)
        .orderBy(F.col("proportion").desc(), "city")
    )


FLAT_COLUMNS = [
    "org_name", "org_id", "sector", "attack_name", "attack_type_id", "status", "description",
    "affected_users", "base_city", "team_id", "team_name", "incident_id", "default_severity",
    "severity", LOSS, "year", "month", "day", "resolution_time_hours",
]


def flat_incidents(m: Model, view_name: str | None = "full_spreadsheet") -> DataFrame:
    """One wide row per incident with its organisation, attack type, team and
    calendar parts; incidents with a NULL or unmatched key drop. Registered
    for SQL consumers under ``view_name``.

    Organisations may be too many to broadcast. They are joined first, so that
    a shuffle for them doesn't carry the texts of attack types and teams."""
    attacks = bounded_broadcast(m.attack_types)
    teams = bounded_broadcast(m.response_teams.drop("status"))
    joined = (
        m.incidents.join(m.organizations, "org_id")
        .join(attacks, "attack_type_id")
        .join(teams, "team_id")
    )
    flat = joined.select(
        *[F.col(c) for c in FLAT_COLUMNS[:15]],
        F.year("incident_date").alias("year"),
        F.month("incident_date").alias("month"),
        weekday_name("incident_date").alias("day"),
        F.col("resolution_time_hours"),
    )
    if view_name:
        flat.createOrReplaceTempView(view_name)
    return flat


def kpi_summary(m: Model) -> DataFrame:
    """One row of headline figures over incidents joined to organisations
    and teams. The fact table is first reduced to one row per (org, team)."""
    per_pair = m.incidents.groupBy("org_id", "team_id").agg(
        F.count("incident_id").alias("n"),
        F.sum(LOSS).alias("l"),
        F.count(LOSS).alias("nl"),
    )
    teams = bounded_broadcast(m.response_teams.select("team_id", "team_name"))
    joined = per_pair.join(m.organizations.select("org_id", "org_name", "sector"), "org_id").join(
        teams, "team_id"
    )
    total = _sum28("l")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_incidents"),
        F.round(total, 2).cast("double").alias("total_loss"),
        F.count_distinct("sector").alias("sectors_affected"),
        F.count_distinct("team_name").alias("team_count"),
        F.count_distinct("org_name").alias("no_of_organizations"),
        F.round(F.try_divide(total, F.sum("nl")), 2).cast("double").alias("avg_loss_per_incident"),
    )


def kpi_rates(m: Model, open_statuses: Sequence[str] = OPEN_STATUSES) -> DataFrame:
    """Resolved and open shares of total loss (money, not counts)."""
    inc = m.incidents
    sums = inc.agg(
        F.sum(LOSS).alias("total"),
        F.sum(F.when(F.col("status") == RESOLVED_STATUS, F.col(LOSS))).alias("resolved"),
        F.sum(F.when(is_open(open_statuses), F.col(LOSS))).alias("open"),
    )
    return sums.select(
        rounded_percent("resolved", "total").alias("Resolution_Rate"),
        rounded_percent("open", "total").alias("Total_Open_Incident_Rate"),
    )


def pivot_summary(
    flat: DataFrame,
    rows: Sequence[str] = ("sector",),
    column: str = "year",
    values: Sequence = (2019, 2020, 2021, 2022, 2023, 2024),
    measure: str = LOSS,
    prefix: str = "y",
) -> DataFrame:
    """Cross-tabulate the sum of ``measure``: one row per ``rows`` value and
    one column per listed ``column`` value. Passing the values avoids a
    discovery job; rows with other values still give their row a line."""
    out = flat.groupBy(*rows).pivot(column, list(values)).agg(_sum28(measure))
    return out.select(*rows, *[F.col(str(v)).alias(f"{prefix}{v}") for v in values])


def _best(df: DataFrame, finding: str, subject: Column, value: Column) -> DataFrame:
    """Highest non-NULL value, ties to the smallest subject; NULLs when none."""
    cand = df.select(subject.alias("s"), value.cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    return cand.agg(
        F.min_by(F.struct("s", "v"), F.struct(-F.col("v"), F.col("s"))).alias("b")
    ).select(F.lit(finding).alias("finding"), F.col("b.s").alias("subject"), F.col("b.v").alias("value"))


def peak_month_consistency(peaks: DataFrame) -> DataFrame:
    """How many years each month was the peak month (ties count)."""
    return (
        peaks.where(F.col("year").isNotNull())
        .groupBy("month")
        .agg(
            F.count("year").alias("years_won"),
            F.min("year").cast("int").alias("first_year"),
            F.max("year").cast("int").alias("last_year"),
        )
    )


def key_findings(m: Model) -> DataFrame:
    """The six headline findings as (finding, subject, value) rows."""
    sectors = sector_loss_vs_average(m).where(F.col("sector").isNotNull())
    peaks = peak_month_consistency(peak_month_per_year(m))
    exposure = unrecovered_exposure(m)
    growth = attack_loss_growth(m)
    cities = overloaded_cities(m)
    targets = persistent_targets(m)
    total_open = exposure.agg(
        F.when(F.count(F.lit(1)) > 0, F.lit("All sectors")).alias("subject"),
        F.sum("unrecovered_loss").cast("double").alias("value"),
    ).select(F.lit("unrecovered_total").alias("finding"), "subject", "value")
    parts = [
        _best(sectors, "top_sector", F.col("sector"), F.col("fin_loss")),
        _best(peaks, "peak_month", F.col("month"), F.col("years_won")),
        total_open,
        _best(growth, "fastest_growing_attack", F.col("attack_name"), F.col("pct_growth_2019_2024")),
        _best(cities, "most_loaded_city", F.col("city"), F.col("proportion")),
        _best(targets, "most_persistent_target", F.col("org_name"), F.col("total_incidents")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
