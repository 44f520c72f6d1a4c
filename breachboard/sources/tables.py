"""Reading the star schema and the feed with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breachboard.model import SCHEMAS, Model


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of a stored table, read with its declared schema.

    Parquet scans push filters and prune columns, so a report that needs two
    columns reads only those two.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_model(spark: SparkSession, root: str) -> Model:
    """The four raw tables under ``root``, as exported (no cleaning)."""
    return Model(
        incidents=scan_table(spark, root, "incidents"),
        organizations=scan_table(spark, root, "organizations"),
        attack_types=scan_table(spark, root, "attack_types"),
        response_teams=scan_table(spark, root, "response_teams"),
    )


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw incident feed: one row per delivered line."""
    return scan_table(spark, root, "incident_feed")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Make a DataFrame readable by name from Spark SQL and return it."""
    df.createOrReplaceTempView(name)
    return df
