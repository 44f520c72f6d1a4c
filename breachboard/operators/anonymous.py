"""Incidents as open data that doesn't tell which organisation was hit."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachboard.functions.dates import month_start
from breachboard.model import Model
from breachboard.operators.joins import bounded_broadcast
from breachboard.sources.workspace import shared_root

LEAST_ORGANIZATIONS = 5
#: What tells where an incident happened. The last columns are left out first.
PLACE = ("month_start", "sector", "city")


def anonymous_incidents(m: Model, unified: DataFrame, least: int = LEAST_ORGANIZATIONS) -> DataFrame:
    """Incidents without ids and names, as precise as ``least`` organisations allow.

    An incident shows its month, sector and city if incidents of so many
    organisations share them. The others show month and sector, or only the month,
    if so many among them share these; ``detail`` says how many of the three columns
    are kept. Where that isn't enough either, ``detail`` is NULL, and the incident must not
    be published. Organisations recorded under several ids in ``unified`` count once.

    Precision is decided over distinct organisations by place, so incidents are only
    joined with a small table of places. Names of attacks are added after the
    organisations, so that a shuffle for these doesn't carry them.
    """
    shared_root(m.incidents.sparkSession)
    orgs = m.organizations.select("org_id", "sector", "city").join(
        unified.select("org_id", "unified_org_id"), "org_id"
    )
    attacks = bounded_broadcast(m.attack_types.select("attack_type_id", "attack_name"))
    incidents = m.incidents.withColumn("month_start", month_start("incident_date"))
    known = incidents.join(attacks, "attack_type_id", "left_semi")
    hit = known.select("org_id", "month_start").distinct().join(orgs, "org_id")
    left = hit.select(*PLACE, "unified_org_id").distinct().checkpoint()
    places = None
    for detail in (3, 2, 1):
        kept = PLACE[:detail]
        groups = left.groupBy(*kept).agg(F.countDistinct("unified_org_id").alias("organizations"))
        enough = bounded_broadcast(groups.where(F.col("organizations") >= least)).alias("enough")
        shared = reduce(and_, (F.col(f"left.{c}").eqNullSafe(F.col(f"enough.{c}")) for c in kept))
        found = left.alias("left").join(enough, shared, "left_semi").select(*PLACE).distinct()
        found = found.withColumn("detail", F.lit(detail))
        places = found if places is None else places.unionByName(found)
        left = left.alias("left").join(enough, shared, "left_anti").checkpoint()
    place = bounded_broadcast(places.checkpoint()).alias("place")
    same = reduce(and_, (F.col(f"i.{c}").eqNullSafe(F.col(f"place.{c}")) for c in PLACE))
    named = incidents.join(orgs, "org_id").join(attacks, "attack_type_id").alias("i")
    return named.join(place, same, "left").select(
        F.when(F.col("detail") >= 1, F.col("i.month_start")).alias("month_start"),
        F.when(F.col("detail") >= 2, F.col("i.sector")).alias("sector"),
        F.when(F.col("detail") >= 3, F.col("i.city")).alias("city"),
        "detail",
        "attack_name",
        "severity",
        "status",
        "financial_loss_ngn",
        "affected_users",
    )
