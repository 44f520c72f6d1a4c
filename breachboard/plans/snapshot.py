"""Build the cleaned model once and keep it as a durable snapshot.

Deduplication is the only step that shuffles whole incident rows. Running it
once, writing the result, and letting every report read the written tables
replaces a long lineage with a Parquet scan: reports then prune columns, push
filters, and skip year partitions, and a lost executor recomputes from files
instead of from the raw export.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breachboard.model import (
    CITY_RULES,
    INCIDENT_COLUMNS,
    INCIDENTS_SCHEMA,
    SCHEMAS,
    SECTOR_RULES,
    STATUS_RULES,
    Model,
)
from breachboard.operators import cleaning, quality
from breachboard.sources.tables import read_model, table_path
from breachboard.sources.workspace import lasting_root

DIMENSIONS = ("organizations", "attack_types", "response_teams")
STORED_INCIDENTS = T.StructType([*INCIDENTS_SCHEMA.fields, T.StructField("year", T.IntegerType())])
#: Session settings with this prefix say where the cleaned tables are stored.
STORED_SETTING = "spark.breachboard.cleaned."
#: To be raised when cleaning gives other results, so that older copies are not read.
CLEANING_VERSION = 1
PUBLISHED = "root string, state string, location string, published_at timestamp"


@dataclass(frozen=True)
class Snapshot:
    """Where a snapshot was written, and its tables read back."""

    location: str
    model: Model
    foreign_keys: DataFrame
    duplicates: DataFrame
    quarantine: DataFrame


def write_incidents_by_year(incidents: DataFrame, path: str) -> None:
    """Write incidents partitioned by incident year (NULL dates get their own
    partition), with any further columns they have. Each task writes its own file
    for every year, which spares a second shuffle of whole rows."""
    (
        incidents.withColumn("year", F.year("incident_date"))
        .write.mode("errorifexists")
        .partitionBy("year")
        .parquet(path)
    )


def read_incidents_by_year(
    spark: SparkSession, path: str, years: tuple[int, int] | None = None
) -> DataFrame:
    """Read a year-partitioned incident table back with exactly the incident
    columns. With ``years``, a first and a last one, only their folders are read."""
    stored = spark.read.schema(STORED_INCIDENTS).parquet(path)
    if years:
        stored = stored.where(F.col("year").between(*years))
    return stored.select(*INCIDENT_COLUMNS)


def write_clean_model(cleaned: Model, base: str) -> None:
    """Store the four tables of a cleaned model, incidents by year."""
    write_incidents_by_year(cleaned.incidents, f"{base}/incidents")
    for name in DIMENSIONS:
        getattr(cleaned, name).write.mode("errorifexists").parquet(f"{base}/{name}")


def source_state(spark: SparkSession, root: str) -> str:
    """A short text that changes whenever the raw tables of ``root`` or the rules
    for cleaning them do. It covers the files' names, sizes and times."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([table_path(root, name) for name in ("incidents", *DIMENSIONS)])
    )
    seen = files.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()
    rules = repr((CLEANING_VERSION, SECTOR_RULES, CITY_RULES, STATUS_RULES))
    return hashlib.sha256(f"{seen[0]} {seen[1]} {rules}".encode()).hexdigest()


def published_snapshots(spark: SparkSession) -> DataFrame:
    """All complete cleaned copies in the shared folder: ``root``, ``state``,
    ``location`` and ``published_at``."""
    try:
        return spark.read.schema(PUBLISHED).parquet(f"{lasting_root(spark)}/cleaned-*/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED)


def stored_clean_model(spark: SparkSession, root: str) -> str:
    """Where the cleaned tables of ``root`` are stored, cleaning them if needed.

    Applications that share a checkpoint folder share the copy. It becomes
    visible with a record that is written after all tables, so a cleaning pass
    that was interrupted is never read. If two applications clean the same files
    at once, both finish, and later ones read the copy published first.
    """
    state = source_state(spark, root)
    setting = f"{STORED_SETTING}{state}"
    location = spark.conf.get(setting, None)
    if location is None:
        found = published_snapshots(spark).where(F.col("state") == state)
        first = found.orderBy("published_at", "location").first()
        location = first["location"] if first else _publish_clean_model(spark, root, state)
        spark.conf.set(setting, location)
    return location


def _publish_clean_model(spark: SparkSession, root: str, state: str) -> str:
    location = f"{lasting_root(spark)}/cleaned-{uuid.uuid4().hex}"
    write_clean_model(cleaning.clean_model(read_model(spark, root)), location)
    record = spark.range(1).select(
        F.lit(root.rstrip("/")).alias("root"),
        F.lit(state).alias("state"),
        F.lit(location).alias("location"),
        F.current_timestamp().alias("published_at"),
    )
    record.coalesce(1).write.parquet(f"{location}/published")
    return location


def replaced_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned copies of ``root`` that no new report reads any more.

    They belong to earlier states of the raw files, or were published after
    another copy of the same state. Nothing is deleted here: whoever runs the
    jobs can remove these folders once the reports that still read them have ended.
    """
    copies = published_snapshots(spark).where(F.col("root") == root.rstrip("/"))
    turn = F.row_number().over(Window.partitionBy("state").orderBy("published_at", "location"))
    current = (F.col("state") == source_state(spark, root)) & (F.col("turn") == 1)
    return copies.withColumn("turn", turn).where(~current).select("location", "published_at")


def build_clean_snapshot(spark: SparkSession, raw: Model, location: str) -> Snapshot:
    """Check keys, audit duplicates, clean, and write the model to ``location``.

    Writes, each as its own table: ``foreign_key_violations`` (counted on the
    raw incidents, before any cleaning), ``duplicate_audit`` (surplus copies of
    incident ids and duplicated dimension keys), ``incidents`` partitioned by
    year, cleaned ``organizations``, the two other dimensions unchanged, and
    ``quarantine`` (deduplicated incidents breaking a validity rule).
    """
    base = location.rstrip("/")
    quality.check_foreign_keys(raw).write.mode("errorifexists").parquet(f"{base}/foreign_key_violations")

    surplus = quality.surplus_copy_numbers(raw.incidents).select(
        F.lit("incidents").alias("table_name"),
        F.col("incident_id").alias("key_value"),
        F.col("copy_number").cast("long").alias("copy_number"),
    )
    dims = quality.dimension_duplicate_audit(raw).select(
        "table_name", "key_value", F.col("copies").alias("copy_number")
    )
    surplus.unionByName(dims).write.mode("errorifexists").parquet(f"{base}/duplicate_audit")

    write_clean_model(cleaning.clean_model(raw), base)

    snap = read_snapshot(spark, base)
    quality.quarantine_invalid_incidents(snap, deduplicated=snap.incidents).write.mode(
        "errorifexists"
    ).parquet(f"{base}/quarantine")
    return Snapshot(
        location=base,
        model=snap,
        foreign_keys=spark.read.parquet(f"{base}/foreign_key_violations"),
        duplicates=spark.read.parquet(f"{base}/duplicate_audit"),
        quarantine=spark.read.parquet(f"{base}/quarantine"),
    )


def read_snapshot(
    spark: SparkSession, location: str, years: tuple[int, int] | None = None
) -> Model:
    """A cleaned model stored by ``write_clean_model``, of all years or some."""
    base = location.rstrip("/")
    return Model(
        incidents=read_incidents_by_year(spark, f"{base}/incidents", years),
        **{name: spark.read.schema(SCHEMAS[name]).parquet(f"{base}/{name}") for name in DIMENSIONS},
    )
