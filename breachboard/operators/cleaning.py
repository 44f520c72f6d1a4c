"""Standardisation of categories and the full cleaning pass.

Each step is a projection, so Spark fuses a table's steps into one pass with
no shuffle. Only deduplication (in ``quality``) moves rows between executors.
Order matters and follows the cleaning script: sector rules; city trim,
sentence case, then repair; incident status sentence case, then repair; then
severity sentence case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachboard.functions.text import first_matching_rule, sentence_case, trim_spaces
from breachboard.model import CITY_RULES, SECTOR_RULES, STATUS_RULES, Model
from breachboard.operators.quality import deduplicate


def standardize_sector(
    orgs: DataFrame, rules: Sequence[tuple[str, str]] = SECTOR_RULES, column: str = "sector"
) -> DataFrame:
    """Map sector spellings to canonical names; the first matching rule wins."""
    return orgs.withColumn(column, first_matching_rule(column, rules))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip spaces from both ends of each named column."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def trim_city(orgs: DataFrame) -> DataFrame:
    return trim_columns(orgs, ["city"])


def sentence_case_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: sentence_case(c) for c in columns})


def sentence_case_city(orgs: DataFrame) -> DataFrame:
    return sentence_case_columns(orgs, ["city"])


def repair_city(orgs: DataFrame, rules: Sequence[tuple[str, str]] = CITY_RULES) -> DataFrame:
    """Any city containing 'ile' (any case) becomes 'Ile-Ife' by default."""
    return orgs.withColumn("city", first_matching_rule("city", rules))


def sentence_case_status(incidents: DataFrame) -> DataFrame:
    return sentence_case_columns(incidents, ["status"])


def repair_status(
    incidents: DataFrame, rules: Sequence[tuple[str, str]] = STATUS_RULES
) -> DataFrame:
    """Restore 'Under Investigation' after sentence case broke its spelling."""
    return incidents.withColumn("status", first_matching_rule("status", rules))


def sentence_case_severity(incidents: DataFrame) -> DataFrame:
    return sentence_case_columns(incidents, ["severity"])


def clean_status(c: str = "status"):
    """Column expression: the status as the cleaning pass leaves it."""
    return first_matching_rule(sentence_case(c), STATUS_RULES)


def clean_organizations(orgs: DataFrame) -> DataFrame:
    """Sector rules, then city trim, sentence case and repair, in one pass."""
    return orgs.transform(standardize_sector).transform(trim_city).transform(
        sentence_case_city
    ).transform(repair_city)


def clean_incidents(incidents: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per incident with status and severity standardised."""
    out = incidents if deduplicated else deduplicate(incidents)
    return (
        out.transform(sentence_case_status)
        .transform(repair_status)
        .transform(sentence_case_severity)
    )


def fill_missing(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace NULL in each column by ``value`` cast to the column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in columns}
    )


def repair_negative(df: DataFrame, column: str = "resolution_time_hours", policy: str = "abs") -> DataFrame:
    """Correct negative values: ``abs`` takes the absolute value, ``null``
    sets them missing. Zero, positive and NULL values stay."""
    c = F.col(column)
    if policy == "abs":
        fixed = F.when(c < 0, -c).otherwise(c)
    elif policy == "null":
        fixed = F.when(c >= 0, c)
    else:
        raise ValueError(f"unknown policy {policy!r}; use 'abs' or 'null'")
    return df.withColumn(column, fixed)


def clean_model(
    raw: Model, fill_missing_values: bool = False, repair_negative_hours: bool = False
) -> Model:
    """The whole cleaning pass: deduplicate incidents, standardise status,
    severity, sector and city. Attack types and teams are kept as read.
    Filling NULLs and repairing negative hours are opt-in."""
    incidents = clean_incidents(raw.incidents)
    if fill_missing_values:
        incidents = fill_missing(incidents, ["financial_loss_ngn", "affected_users"])
    if repair_negative_hours:
        incidents = repair_negative(incidents)
    return raw.with_(incidents=incidents, organizations=clean_organizations(raw.organizations))
