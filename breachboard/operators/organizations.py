"""Recognising organisations recorded under several ids or spellings."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachboard.operators.joins import bounded_broadcast

#: So many pairs of ids take less than 100 MB in a broadcast.
BROADCAST_PAIRS = 1_000_000


def _composed(names: Column) -> Column:
    """Names with letters and their accents composed (NFC).

    The function is defined inside, so that executors need not have this package.
    """

    @F.arrow_udf("string")
    def compose(batch: pa.Array) -> pa.Array:
        return pa.array(
            [name and unicodedata.normalize("NFC", name) for name in batch.to_pylist()], pa.string()
        )

    return compose(names)


def name_key(name: Column) -> Column:
    """What equal names share: composed letters, single spaces, lower case."""
    spaced = F.regexp_replace(_composed(name), r"(?U)\s+", " ")
    return F.lower(F.trim(spaced))


def unify_organizations(organizations: DataFrame) -> DataFrame:
    """Each organisation's id with the smallest id of the same name.

    Adds to ``org_id`` the ``unified_org_id`` and ``unified_name``, that
    organisation's name as written. NULL and blank names match nothing.
    """
    keyed = organizations.select("org_id", "org_name", name_key(F.col("org_name")).alias("key"))
    first = (
        keyed.where("key <> ''")
        .groupBy("key")
        .agg(F.min(F.struct("org_id", "org_name")).alias("first"))
    )
    return keyed.join(first, "key", "left").select(
        "org_id",
        F.coalesce("first.org_id", "org_id").alias("unified_org_id"),
        F.when(F.col("first").isNull(), F.col("org_name"))
        .otherwise(F.col("first.org_name"))
        .alias("unified_name"),
    )


def with_unified_ids(incidents: DataFrame, unified: DataFrame) -> DataFrame:
    """Incidents with ``org_id`` replaced by the unified id. NULL and unknown
    ids stay as they are.

    Only ids that change are looked up. Up to ``BROADCAST_PAIRS`` of them leave the
    incidents where they are; more are joined by a shuffle."""
    ids = unified.where("org_id <> unified_org_id").select("org_id", "unified_org_id")
    return incidents.join(bounded_broadcast(ids, BROADCAST_PAIRS), "org_id", "left").select(
        *(
            F.coalesce("unified_org_id", "org_id").alias("org_id") if c == "org_id" else F.col(c)
            for c in incidents.columns
        )
    )
