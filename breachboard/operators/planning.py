"""Looking ahead: expected incidents by month, and where to base new teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachboard.functions.text import first_matching_rule, sentence_case, trim_spaces
from breachboard.model import CITY_RULES, Model


def forecast_monthly_incidents(m: Model, years: tuple[int, ...] = (2024, 2025), counted: int = 2024) -> DataFrame:
    """Expected incidents for each month of ``years``.

    A year's total is the one before it plus the mean yearly increase so far,
    and is spread over the months as in all earlier years together. Only
    incidents of earlier years are used. Returns ``month_start``, ``incidents``
    (what was counted, for years up to ``counted``), ``forecast`` and
    ``year_before`` (the count of the same month one year earlier).
    """
    spark = m.incidents.sparkSession
    monthly = (
        m.incidents.where("incident_date is not null")
        .groupBy(F.year("incident_date").alias("year"), F.month("incident_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    wanted = spark.range(1, 13).select(
        F.col("id").cast("int").alias("month"),
        F.explode(F.array(*map(F.lit, years))).alias("target"),
    )
    earlier = monthly.join(F.broadcast(wanted.select("target").distinct()), F.col("year") < F.col("target"))
    totals = earlier.groupBy("target", "year").agg(F.sum("n").alias("n"))
    last = F.coalesce(F.max(F.when(F.col("year") == F.col("target") - 1, F.col("n"))), F.lit(0))
    spans = F.col("target") - 1 - F.min("year")
    increase = F.when(spans > 0, (last - F.min_by("n", "year")) / spans).otherwise(0)
    levels = totals.groupBy("target").agg(F.sum("n").alias("all"), (last + increase).alias("level"))
    shares = earlier.groupBy("target", "month").agg(F.sum("n").alias("in_month"))
    counts = monthly.select(F.col("year").alias("target"), "month", "n")
    repeated = monthly.select((F.col("year") + 1).alias("target"), "month", F.col("n").alias("before"))
    seen = F.coalesce("n", F.lit(0)).cast("long")
    expected = F.greatest(F.col("level"), F.lit(0.0)) * F.col("in_month") / F.col("all")
    return (
        wanted.join(levels, "target", "left")
        .join(shares, ["target", "month"], "left")
        .join(counts, ["target", "month"], "left")
        .join(repeated, ["target", "month"], "left")
        .select(
            F.make_date("target", "month", F.lit(1)).alias("month_start"),
            F.when(F.col("target") <= counted, seen).alias("incidents"),
            F.coalesce(expected, F.lit(0.0)).alias("forecast"),
            F.coalesce("before", F.lit(0)).cast("long").alias("year_before"),
        )
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Summed absolute errors over months with both a count and one for the
    same month a year earlier: of the forecast, and of repeating that count.

    ``forecast`` has ``month_start``, ``incidents``, ``forecast`` and
    ``year_before``.
    """
    known = forecast.where("incidents is not null")
    return known.agg(
        F.sum(F.abs(F.col("forecast") - F.col("incidents"))).alias("forecast_error"),
        F.sum(F.abs(F.col("year_before") - F.col("incidents"))).alias("repeat_error"),
    )


def team_deployment_plan(m: Model, new_teams: int = 20) -> DataFrame:
    """In which cities to base new teams, the most loaded city first each time.

    Load is incidents for each team of a city. A city's load after each further
    team is known beforehand and only falls, so placing teams one at a time
    picks the ``new_teams`` highest loads of all cities; ties go to the city
    first in byte order. One row per city, with and without new teams.
    """
    city = first_matching_rule(sentence_case(trim_spaces("base_city")), CITY_RULES)
    teams = m.response_teams.select("team_id", city.alias("city"))
    handled = m.incidents.groupBy("team_id").agg(F.count(F.lit(1)).alias("n"))
    cities = (
        teams.join(handled, "team_id", "left")
        .groupBy("city")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("incidents"),
            F.count(F.lit(1)).alias("teams"),
        )
    )
    turns = F.explode(F.sequence(F.lit(0), F.lit(new_teams - 1))).alias("added")
    placed = (
        cities.select("city", "incidents", "teams", turns)
        .orderBy(F.desc(F.col("incidents") / (F.col("teams") + F.col("added"))), "city", "added")
        .limit(new_teams)
        .groupBy(F.col("city").alias("chosen"))
        .agg(F.count(F.lit(1)).alias("added"))
    )
    added = F.coalesce("added", F.lit(0)).cast("long")
    return cities.join(placed, F.col("city").eqNullSafe(F.col("chosen")), "left").select(
        "city",
        "incidents",
        "teams",
        added.alias("added_teams"),
        (F.col("incidents") / F.col("teams")).alias("load_before"),
        (F.col("incidents") / (F.col("teams") + added)).alias("load_after"),
    )
