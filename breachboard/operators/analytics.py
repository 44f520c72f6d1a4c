"""Further analyses of the cleaned model: trends, mixes, rollups, per-team
statistics, repeat-victim intervals and loss outliers.

The same plan rules as the reports apply: aggregate the fact table to the
join key first, broadcast only dimensions of proven size, and run windows
without a partition column only on aggregated rows. Two operators need row
order inside a group and are built so that no group is unbounded:
``org_incident_intervals`` (ordering within an organisation, which can hold a
large share of all incidents) and ``loss_outliers_by_attack`` (an exact order
statistic per attack type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachboard.functions.dates import month_start, weekday_name
from breachboard.functions.numeric import percent, rounded_percent
from breachboard.functions.text import sentence_case
from breachboard.model import OPEN_STATUSES, RESOLVED_STATUS, SMALL_DIMENSION_MAX_ROWS, Model
from breachboard.operators.joins import bounded_broadcast, row_count_at_most
from breachboard.operators.reports import attack_loss_growth, is_open

LOSS = "financial_loss_ngn"


def _sum28(c: str):
    return F.sum(c).cast("decimal(28,2)")


def incidents_between_dates(m: Model, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Cleaned incidents dated within ``[start, end]``; NULL dates excluded.

    On a snapshot partitioned by year the filter prunes partitions; on raw
    input it must run after deduplication, since the surviving copy of an id
    decides the date.
    """
    return m.incidents.where(
        F.col("incident_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    )


def sector_of_incident(m: Model) -> DataFrame:
    """Incident rows with their organisation's sector (unmatched drop)."""
    return m.incidents.join(m.organizations.select("org_id", "sector"), "org_id")


def loss_share_within_sector(m: Model) -> DataFrame:
    """Beside each incident, its sector's total loss and its percentage share.

    Sector totals come from a per-organisation pre-aggregate; the resulting
    table has one row per sector and is joined back instead of a window partitioned by sector, which would put a
    whole sector in one task.
    """
    per_org = m.incidents.groupBy("org_id").agg(F.sum(LOSS).alias("l"))
    orgs = m.organizations.select("org_id", "sector")
    totals = per_org.join(orgs, "org_id").groupBy("sector").agg(_sum28("l").alias("sector_total"))
    totals = totals.withColumnRenamed("sector", "sector_key")
    rows = sector_of_incident(m).select("incident_id", "sector", LOSS)
    # One row per sector value: adaptive execution broadcasts it at run time
    # once its measured size is known to be small.
    joined = rows.join(totals, F.col("sector").eqNullSafe(F.col("sector_key")))
    return joined.select(
        "incident_id",
        "sector",
        LOSS,
        "sector_total",
        percent(F.col(LOSS), F.col("sector_total")).alias("share_pct"),
    )


def yoy_loss_change(m: Model) -> DataFrame:
    """Loss per attack and calendar year against the year just before it; a
    missing year is not bridged."""
    per_type = (
        m.incidents.where(F.col("incident_date").isNotNull())
        .groupBy("attack_type_id", F.year("incident_date").alias("year"))
        .agg(F.sum(LOSS).alias("l"))
    )
    attacks = bounded_broadcast(m.attack_types.select("attack_type_id", "attack_name"))
    cur = per_type.join(attacks, "attack_type_id").groupBy("attack_name", "year").agg(
        F.round(_sum28("l"), 2).alias("total_loss")
    )
    prior = cur.select(
        "attack_name", (F.col("year") + 1).alias("year"), F.col("total_loss").alias("prior_loss")
    )
    out = cur.join(prior, ["attack_name", "year"], "left")
    return out.select(
        "attack_name",
        F.col("year").cast("int"),
        F.col("total_loss").cast("double"),
        F.col("prior_loss").cast("double"),
        rounded_percent(F.col("total_loss") - F.col("prior_loss"), "prior_loss").alias("yoy_pct"),
    )


def attack_growth_ranking(m: Model) -> DataFrame:
    """Attack names ranked by growth from their first to last present year."""
    g = attack_loss_growth(m)
    per_name = g.groupBy("attack_name").agg(
        F.when(F.count_if(F.col("year").isNull()) > 0, F.lit(None).cast("int"))
        .otherwise(F.min("year"))
        .alias("first_year"),
        F.max("year").alias("last_year"),
        F.first("pct_growth_2019_2024", ignorenulls=True).alias("pct_growth"),
    )
    w = Window.orderBy(F.col("pct_growth").desc_nulls_last())
    return per_name.select(
        "attack_name",
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        "pct_growth",
        F.rank().over(w).cast("int").alias("growth_rank"),
    )


def severity_mismatch_audit(m: Model) -> DataFrame:
    """Per attack name, how often the recorded severity differs from the
    attack type's default (sentence-cased the same way)."""
    per = m.incidents.groupBy("attack_type_id", "severity").agg(F.count(F.lit(1)).alias("n"))
    attacks = bounded_broadcast(
        m.attack_types.select(
            "attack_type_id", "attack_name", sentence_case("default_severity").alias("dflt")
        )
    )
    j = per.join(attacks, "attack_type_id")
    both = F.col("severity").isNotNull() & F.col("dflt").isNotNull()
    agg = j.groupBy("attack_name").agg(
        F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).cast("long").alias("compared"),
        F.coalesce(
            F.sum(F.when(both & (F.col("severity") != F.col("dflt")), F.col("n"))), F.lit(0)
        ).cast("long").alias("mismatched"),
    )
    return agg.select(
        "attack_name", "compared", "mismatched",
        rounded_percent("mismatched", "compared").alias("mismatch_pct"),
    )


def monthly_loss_trend(m: Model) -> DataFrame:
    """Incidents and loss per calendar month with the running loss total.
    The running window runs over one row per month, never over incidents."""
    per_month = (
        m.incidents.where(F.col("incident_date").isNotNull())
        .groupBy(month_start("incident_date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("incident_count"), _sum28(LOSS).alias("month_loss"))
    )
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "month_start",
        "incident_count",
        "month_loss",
        F.sum("month_loss").over(w).cast("decimal(38,2)").alias("running_loss"),
    )


def sector_year_severity_rollup(m: Model) -> DataFrame:
    """Loss and counts by sector, year and severity with subtotals at every
    coarser level and a grand total; ``level`` is the number of grouping
    columns kept. The rollup runs over a per-(org, year, severity) aggregate."""
    per = m.incidents.groupBy("org_id", F.year("incident_date").alias("year"), "severity").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LOSS).alias("l")
    )
    j = per.join(m.organizations.select("org_id", "sector"), "org_id")
    r = j.rollup("sector", "year", "severity").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").cast("long").alias("incident_count"),
        _sum28("l").alias("total_loss"),
    )
    level = (
        F.lit(3)
        - F.col("gid").bitwiseAND(F.lit(4)) / 4
        - F.col("gid").bitwiseAND(F.lit(2)) / 2
        - F.col("gid").bitwiseAND(F.lit(1))
    ).cast("int")
    return r.select(
        "sector", F.col("year").cast("int"), "severity", level.alias("level"),
        "incident_count", "total_loss",
    )


def city_loss_exposure(m: Model, open_statuses=OPEN_STATUSES) -> DataFrame:
    """Loss and incident counts by the victim organisation's cleaned city."""
    per_org = m.incidents.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(LOSS).alias("l"),
        F.count_if(is_open(open_statuses)).alias("o"),
    )
    j = per_org.join(m.organizations.select("org_id", "city"), "org_id")
    return j.groupBy("city").agg(
        F.count_distinct("org_id").alias("org_count"),
        F.sum("n").cast("long").alias("incident_count"),
        _sum28("l").alias("total_loss"),
        F.sum("o").cast("long").alias("open_incidents"),
    )


def team_resolution_time_stats(m: Model) -> DataFrame:
    """Per team: resolved incidents with usable hours, and the count, mean,
    exact median and maximum of those hours.

    The median keeps a value-to-count map per team; hours are recorded in
    quarter hours, so the map is bounded by the number of distinct hour values,
    not by the number of incidents.
    """
    res = m.incidents.where(
        (F.col("status") == RESOLVED_STATUS)
        & F.col("resolution_time_hours").isNotNull()
        & (F.col("resolution_time_hours") >= 0)
    )
    teams = bounded_broadcast(m.response_teams.select("team_id", "team_name"))
    h = F.col("resolution_time_hours")
    return res.join(teams, "team_id").groupBy("team_id", "team_name").agg(
        F.count(F.lit(1)).alias("resolved_count"),
        F.avg(h).alias("mean_hours"),
        F.median(h).cast("double").alias("median_hours"),
        F.max(h).alias("max_hours"),
    )


def open_backlog_by_team(m: Model, as_of: str = "2025-01-31", open_statuses=OPEN_STATUSES) -> DataFrame:
    """Every team with its open incidents, their loss and the age in days of
    its oldest open incident on ``as_of``."""
    per_team = (
        m.incidents.where(is_open(open_statuses))
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("open_incidents"),
            _sum28(LOSS).alias("open_loss"),
            F.min("incident_date").alias("oldest_open_date"),
        )
    )
    teams = m.response_teams.select("team_id", "team_name")
    return teams.join(per_team, "team_id", "left").select(
        "team_id",
        "team_name",
        F.coalesce("open_incidents", F.lit(0)).cast("long").alias("open_incidents"),
        "open_loss",
        "oldest_open_date",
        F.datediff(F.to_date(F.lit(as_of)), F.col("oldest_open_date")).cast("int").alias("age_days"),
    )


def org_incident_intervals(m: Model) -> DataFrame:
    """For every dated incident of a known organisation, the previous incident
    of the same organisation (by date, then id) and the days since it.

    A window partitioned by organisation alone would send a hot organisation's
    whole history to one task. Instead rows are windowed per (organisation,
    day), which is bounded by one organisation's incidents on one day, and the
    first incident of each day is linked to the last incident of the
    organisation's previous active day through a per-day summary. That summary
    has at most one row per organisation and calendar day, so its window per
    organisation is bounded by the number of days in the data's span.
    """
    inc = m.incidents.where(F.col("org_id").isNotNull() & F.col("incident_date").isNotNull()).select(
        "incident_id", "org_id", "incident_date"
    )
    day_w = Window.partitionBy("org_id", "incident_date").orderBy("incident_id")
    within = inc.withColumn("prev_same_day", F.lag("incident_id").over(day_w))
    days = inc.groupBy("org_id", "incident_date").agg(F.max("incident_id").alias("last_id"))
    org_w = Window.partitionBy("org_id").orderBy("incident_date")
    links = days.select(
        "org_id",
        "incident_date",
        F.lag("last_id").over(org_w).alias("prev_day_last_id"),
        F.lag("incident_date").over(org_w).alias("prev_day"),
    )
    out = within.join(links, ["org_id", "incident_date"])
    return out.select(
        "incident_id",
        "org_id",
        "incident_date",
        F.coalesce("prev_same_day", "prev_day_last_id").alias("prev_incident_id"),
        F.when(F.col("prev_same_day").isNotNull(), F.lit(0))
        .otherwise(F.datediff("incident_date", "prev_day"))
        .cast("int")
        .alias("days_since_prev"),
    )


def weekday_incident_profile(m: Model) -> DataFrame:
    """Incidents and loss by English weekday name, with each day's share of
    all dated incidents."""
    per_day = (
        m.incidents.where(F.col("incident_date").isNotNull())
        .groupBy(weekday_name("incident_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("incident_count"), _sum28(LOSS).alias("total_loss"))
    )
    total = per_day.agg(F.sum("incident_count")).scalar()
    return per_day.select(
        "day", "incident_count", "total_loss", percent(F.col("incident_count"), total).alias("share_pct")
    )


def attack_mix_by_sector(m: Model) -> DataFrame:
    """Within each sector, each attack's share of incidents and of loss."""
    per = m.incidents.groupBy("org_id", "attack_type_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LOSS).alias("l")
    )
    attacks = bounded_broadcast(m.attack_types.select("attack_type_id", "attack_name"))
    j = per.join(m.organizations.select("org_id", "sector"), "org_id").join(attacks, "attack_type_id")
    pairs = j.groupBy("sector", "attack_name").agg(
        F.sum("n").cast("long").alias("incident_count"), _sum28("l").alias("total_loss")
    )
    sectors = pairs.groupBy(F.col("sector").alias("sector_key")).agg(
        F.sum("incident_count").alias("sector_n"), F.sum("total_loss").alias("sector_l")
    )
    out = pairs.join(sectors, F.col("sector").eqNullSafe(F.col("sector_key")))
    return out.select(
        "sector",
        "attack_name",
        "incident_count",
        "total_loss",
        percent(F.col("incident_count"), F.col("sector_n")).alias("count_share_pct"),
        percent(F.col("total_loss"), F.col("sector_l")).alias("loss_share_pct"),
    )


def resolution_rate_by_sector(m: Model) -> DataFrame:
    """Per sector and year, the share of incidents resolved (by count)."""
    per = m.incidents.groupBy("org_id", F.year("incident_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == RESOLVED_STATUS).alias("r"),
    )
    j = per.join(m.organizations.select("org_id", "sector"), "org_id")
    agg = j.groupBy("sector", "year").agg(
        F.sum("n").cast("long").alias("incidents"), F.sum("r").cast("long").alias("resolved")
    )
    return agg.select(
        "sector", F.col("year").cast("int"), "incidents", "resolved",
        rounded_percent("resolved", "incidents").alias("resolved_pct"),
    )


def exact_quantile_by_group(
    df: DataFrame,
    group: str,
    value: str,
    q: float,
    accuracy: int = 100_000,
    margin: float | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Exact lower order statistic per group: the smallest value ``v`` with at
    least ``q`` of the group's non-NULL values ``<= v``.

    An exact selection needs row order, but sorting a whole group in one task
    does not scale. Instead a mergeable sketch (``percentile_approx``)
    brackets the answer between the ``q - margin`` and ``q + margin``
    quantiles; exact counts confirm the bracket holds the target rank, and only
    the distinct values inside it are ranked. A group whose bracket misses (which the
    sketch's error bound makes unlikely) falls back to ranking all its values,
    so the result is always exact.

    The sketch's rank error is at most ``n / accuracy``; the default margin is
    twenty times that, so about ``40 / accuracy`` of a group's rows are ranked.
    Per-group tables are broadcast only when the caller has proven the number
    of groups small (``few_groups``); otherwise adaptive execution picks the
    join from their measured size.
    """
    if margin is None:
        margin = 20.0 / accuracy

    def small(t: DataFrame) -> DataFrame:
        return F.broadcast(t) if few_groups else t

    vals = df.where(F.col(value).isNotNull()).select(group, value)
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    sketch = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, F.array(F.lit(lo_q), F.lit(hi_q)), accuracy).alias("b"),
    ).select(group, "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    need = F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(str(q)).cast("decimal(12,10)")).cast("long")
    sketch = sketch.withColumn("k", F.greatest(need, F.lit(1)))
    sk = small(sketch)
    counted = vals.join(sk, group).groupBy(group).agg(
        F.count_if(F.col(value) < F.col("lo")).alias("below"),
        F.count_if(F.col(value) <= F.col("hi")).alias("upto"),
    )
    plan = sketch.join(counted, group).withColumn(
        "ok", (F.col("below") < F.col("k")) & (F.col("k") <= F.col("upto"))
    )
    plan = plan.select(
        group,
        "k",
        F.when(F.col("ok"), F.col("below")).otherwise(F.lit(0)).alias("offset"),
        "ok",
        "lo",
        "hi",
    )
    pb = small(plan)
    cand = vals.join(pb, group).where(
        ~F.col("ok") | ((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi")))
    )
    # Equal values are counted before the ranking, so ties cost one row.
    counts = cand.groupBy(group, value, "k", "offset").agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("copies").over(w) + F.col("offset"))
    reached = (F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("copies") < F.col("k"))
    return ranked.where(reached).select(group, F.col(value).alias("quantile"))


def loss_outliers_by_attack(m: Model, q: float = 0.99) -> DataFrame:
    """Incidents whose loss exceeds the exact ``q`` order statistic of losses
    of the same attack type."""
    attacks = m.attack_types.select("attack_type_id", "attack_name")
    few = row_count_at_most(attacks, SMALL_DIMENSION_MAX_ROWS)
    if few:
        attacks = F.broadcast(attacks)
    rows = m.incidents.where(F.col(LOSS).isNotNull()).join(attacks, "attack_type_id")
    p = exact_quantile_by_group(rows, "attack_type_id", LOSS, q, few_groups=few)
    p = p.withColumnRenamed("quantile", "p99")
    out = rows.join(F.broadcast(p) if few else p, "attack_type_id").where(F.col(LOSS) > F.col("p99"))
    return out.select(
        "incident_id",
        "attack_name",
        LOSS,
        F.col("p99").cast("decimal(18,2)"),
        F.when(F.col("p99") != 0, F.col(LOSS).cast("double") / F.col("p99").cast("double")).alias("ratio"),
    )


def sector_attack_trend(m: Model) -> DataFrame:
    """Per sector, attack name and calendar year: incidents and loss, and the
    change from the most recent earlier year in which the same sector saw the
    same attack (NULL for its first year).

    Incidents are first reduced to (organisation, attack type, year), so the
    join with the dimensions and the window run on aggregated rows: the
    window's partitions hold one row per year of a (sector, attack) pair.
    """
    per = (
        m.incidents.where(F.col("incident_date").isNotNull())
        .groupBy("org_id", "attack_type_id", F.year("incident_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(LOSS).alias("l"))
    )
    attacks = bounded_broadcast(m.attack_types.select("attack_type_id", "attack_name"))
    j = per.join(m.organizations.select("org_id", "sector"), "org_id").join(attacks, "attack_type_id")
    cur = j.groupBy("sector", "attack_name", "year").agg(
        F.sum("n").cast("long").alias("incident_count"), _sum28("l").alias("total_loss")
    )
    w = Window.partitionBy("sector", "attack_name").orderBy("year")
    out = cur.select(
        "*",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("incident_count").over(w).alias("previous_count"),
        F.lag("total_loss").over(w).alias("previous_loss"),
    )
    return out.select(
        "sector",
        "attack_name",
        F.col("year").cast("int"),
        "incident_count",
        "total_loss",
        F.col("previous_year").cast("int"),
        (F.col("incident_count") - F.col("previous_count")).cast("long").alias("count_change"),
        (F.col("total_loss") - F.col("previous_loss")).cast("decimal(28,2)").alias("loss_change"),
    )


def repeat_victim_rate(m: Model) -> DataFrame:
    """Per sector and calendar year: organisations with at least one dated
    incident that year, how many of them were also hit the year before, and
    that share in percent.

    Organisation-years are made distinct with partial aggregation and matched
    with the year before by an equi-join on (organisation, year), so no step
    holds one organisation's incidents together.
    """
    hit = (
        m.incidents.where(F.col("org_id").isNotNull() & F.col("incident_date").isNotNull())
        .select("org_id", F.year("incident_date").alias("year"))
        .distinct()
    )
    before = hit.select("org_id", (F.col("year") + 1).alias("year"), F.lit(True).alias("__prev"))
    flagged = hit.join(before, ["org_id", "year"], "left")
    sectors = m.organizations.select("org_id", "sector").distinct()
    per = flagged.join(sectors, "org_id").groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("affected_orgs"), F.count_if(F.col("__prev").isNotNull()).alias("repeat_orgs")
    )
    return per.select(
        "sector",
        F.col("year").cast("int"),
        F.col("affected_orgs").cast("long"),
        F.col("repeat_orgs").cast("long"),
        rounded_percent("repeat_orgs", "affected_orgs").alias("repeat_pct"),
    )


def affected_users_per_loss(m: Model) -> DataFrame:
    """Per attack name: loss per affected user over the incidents that record
    both measures, with the incidents lacking either measure counted apart so
    that the ratio is not read as covering them."""
    both = F.col(LOSS).isNotNull() & F.col("affected_users").isNotNull()
    per = m.incidents.groupBy("attack_type_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(both).alias("measured"),
        F.sum(F.when(both, F.col(LOSS))).alias("l"),
        F.sum(F.when(both, F.col("affected_users"))).alias("u"),
    )
    attacks = bounded_broadcast(m.attack_types.select("attack_type_id", "attack_name"))
    agg = per.join(attacks, "attack_type_id").groupBy("attack_name").agg(
        F.sum("n").cast("long").alias("incidents"),
        F.sum("measured").cast("long").alias("measured_incidents"),
        _sum28("l").alias("measured_loss"),
        F.sum("u").cast("long").alias("measured_users"),
    )
    return agg.select(
        "attack_name",
        "incidents",
        "measured_incidents",
        (F.col("incidents") - F.col("measured_incidents")).alias("unmeasured_incidents"),
        "measured_loss",
        "measured_users",
        (F.col("measured_loss").cast("double") / F.nullif(F.col("measured_users"), F.lit(0)).cast("double")).alias(
            "loss_per_user"
        ),
    )


def org_loss_concentration(m: Model, share: float = 0.8, buckets: int = 256, accuracy: int = 100_000) -> DataFrame:
    """Per sector: organisations with a known loss, their total loss, and the
    fewest organisations whose losses, largest first, reach ``share`` of
    the sector total (``top_orgs``), also as a percentage of the sector's
    organisations. NULL where the sector total is not positive.

    Ranking a sector's organisations in one window would put a sector with
    most of the organisations in one task. Instead a quantile sketch of the
    positive organisation totals cuts each sector into ``buckets`` value
    ranges; bucket sums and counts (a few hundred rows per sector) locate the
    range where the running total crosses the target, and only that range is
    ranked, by distinct value, so a large tie block is one row. The count is
    exact: organisations below the target's range are never needed and equal
    totals are interchangeable. Totals that are zero or negative never help
    reach the target, since the running total of the positive totals
    reaches the sector total first.
    """
    per_org = (
        m.incidents.where(F.col("org_id").isNotNull() & F.col(LOSS).isNotNull())
        .groupBy("org_id")
        .agg(F.sum(LOSS).cast("decimal(28,2)").alias("l"))
    )
    ot = per_org.join(m.organizations.select("org_id", "sector").distinct(), "org_id")
    target = F.col("sector_loss") * F.lit(str(share)).cast("decimal(10,9)")
    totals = ot.groupBy("sector").agg(
        F.count(F.lit(1)).alias("organizations"), F.sum("l").cast("decimal(28,2)").alias("sector_loss")
    ).withColumn("target", target)

    def on_sector(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.withColumnRenamed("sector", "__s")
        return left.join(r, left["sector"].eqNullSafe(r["__s"])).drop("__s")

    pos = ot.where(F.col("l") > 0)
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    cuts = pos.groupBy("sector").agg(F.percentile_approx("l", probs, accuracy).alias("cuts"))
    bucketed = on_sector(pos, cuts).select(
        "sector", "l", F.size(F.filter("cuts", lambda c: c < F.col("l"))).alias("bucket")
    )
    per_bucket = bucketed.groupBy("sector", "bucket").agg(
        F.count(F.lit(1)).alias("c"), F.sum("l").alias("s")
    )
    w = Window.partitionBy("sector").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run = on_sector(per_bucket, totals.select("sector", "target")).select(
        "sector",
        "bucket",
        "target",
        (F.sum("s").over(w) - F.col("s")).alias("s_before"),
        (F.sum("c").over(w) - F.col("c")).alias("n_before"),
        F.sum("s").over(w).alias("s_through"),
    )
    crossing = run.where((F.col("s_before") < F.col("target")) & (F.col("target") <= F.col("s_through")))

    inside = bucketed.join(
        crossing.withColumnRenamed("sector", "__s"),
        bucketed["sector"].eqNullSafe(F.col("__s")) & (bucketed["bucket"] == crossing["bucket"]),
    )
    values = inside.groupBy("sector", "l", "target", "s_before", "n_before").agg(F.count(F.lit(1)).alias("c"))
    vw = Window.partitionBy("sector").orderBy(F.col("l").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    vrun = values.select(
        "sector",
        "l",
        "c",
        "target",
        (F.col("s_before") + F.sum(F.col("c") * F.col("l")).over(vw) - F.col("c") * F.col("l")).alias("sv_before"),
        (F.col("n_before") + F.sum("c").over(vw) - F.col("c")).alias("nv_before"),
    )
    hit = vrun.where(
        (F.col("sv_before") < F.col("target")) & (F.col("target") <= F.col("sv_before") + F.col("c") * F.col("l"))
    )
    # Fewest copies m of value l with sv_before + m * l >= target; the decimal
    # quotient may be rounded, so its floor is confirmed by multiplication.
    need = F.col("target") - F.col("sv_before")
    m0 = F.floor(need / F.col("l")).cast("long")
    copies = F.when(m0 * F.col("l") >= need, m0).otherwise(m0 + 1)
    top = hit.select("sector", (F.col("nv_before") + copies).alias("top_orgs"))

    t = totals.withColumnRenamed("sector", "__s")
    out = t.join(top, t["__s"].eqNullSafe(top["sector"]), "left")
    return out.select(
        F.col("__s").alias("sector"),
        F.col("organizations").cast("long"),
        "sector_loss",
        F.when(F.col("sector_loss") > 0, F.col("top_orgs")).cast("long").alias("top_orgs"),
        F.when(F.col("sector_loss") > 0, rounded_percent("top_orgs", "organizations")).alias("top_orgs_pct"),
    )


TARGET_HOURS = {"Critical": 24, "High": 48, "Medium": 72, "Low": 120}


def team_response_sla(m: Model, targets: dict[str, int] = TARGET_HOURS) -> DataFrame:
    """Per team and severity, resolved incidents closed within their target.

    Only resolution times of at least 0 hours are measured. A severity without
    a target keeps its row, with the target and what depends on it NULL.
    """
    hours = F.col("resolution_time_hours")
    measured = (hours >= 0) & ~F.isnan(hours)
    target = F.lit(None).cast("int")
    for severity, most in targets.items():
        target = F.when(F.col("severity") == severity, most).otherwise(target)
    per_team = (
        m.incidents.where("status = 'Resolved' and team_id is not null")
        .groupBy("team_id", "severity")
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.count_if(measured).alias("measured"),
            F.count_if(measured & (hours <= target)).alias("within"),
        )
    )
    within = F.when(target.isNotNull(), F.col("within"))
    return per_team.join(m.response_teams, "team_id").select(
        "team_id",
        "team_name",
        "severity",
        target.alias("target_hours"),
        "resolved",
        "measured",
        within.alias("within_target"),
        rounded_percent(within, "measured").alias("within_target_pct"),
    )
