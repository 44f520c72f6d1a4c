"""Loading the three dimension files into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachboard.model import SCHEMAS
from breachboard.sources.csv_files import load_csv
from breachboard.sources.workspace import new_location

DIMENSIONS = ("organizations", "attack_types", "response_teams")


def load_dimension_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load ``<folder>/<table>.csv`` for each dimension and store it as a table.

    Types are declared and a malformed line fails the load. Each table is
    written under its own column names and read back.
    """
    tables = {}
    for name in DIMENSIONS:
        location = new_location(spark, name)
        load_csv(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name]).write.parquet(location)
        tables[name] = spark.read.parquet(location)
    return tables


def list_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all dimensions under common column names."""
    names = ("id", "name", "attribute_1", "attribute_2")
    return reduce(
        DataFrame.unionByName,
        (table.toDF(*names).select(F.lit(name).alias("table_name"), *names) for name, table in tables.items()),
    )
