"""Data model: declared schemas, keys, the four-table container and defaults.

Schemas are declared, never inferred. All raw columns are nullable because
the exported tables carry NULLs and orphans in every foreign key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("incident_date", T.DateType()),
        T.StructField("org_id", T.LongType()),
        T.StructField("attack_type_id", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("financial_loss_ngn", T.DecimalType(18, 2)),
        T.StructField("affected_users", T.LongType()),
        T.StructField("resolution_time_hours", T.DoubleType()),
        T.StructField("team_id", T.LongType()),
    ]
)

ORGANIZATIONS_SCHEMA = T.StructType(
    [
        T.StructField("org_id", T.LongType()),
        T.StructField("org_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

ATTACK_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("attack_type_id", T.LongType()),
        T.StructField("attack_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("default_severity", T.StringType()),
    ]
)

RESPONSE_TEAMS_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("base_city", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "incidents": INCIDENTS_SCHEMA,
    "organizations": ORGANIZATIONS_SCHEMA,
    "attack_types": ATTACK_TYPES_SCHEMA,
    "response_teams": RESPONSE_TEAMS_SCHEMA,
    "incident_feed": FEED_SCHEMA,
}

INCIDENT_COLUMNS = [f.name for f in INCIDENTS_SCHEMA.fields]

# Every incident column except the key, in table order: the tie-break used to
# pick one surviving row among copies of an incident id.
INCIDENT_PAYLOAD = [c for c in INCIDENT_COLUMNS if c != "incident_id"]

# Primary key of each table (its first column).
KEYS = {
    "incidents": "incident_id",
    "organizations": "org_id",
    "attack_types": "attack_type_id",
    "response_teams": "team_id",
}

# Foreign keys of the fact table: constraint name, fact column, parent table.
FOREIGN_KEYS = [
    ("fk_incidents_org", "org_id", "organizations"),
    ("fk_incidents_team", "team_id", "response_teams"),
    ("fk_incidents_attack", "attack_type_id", "attack_types"),
]

# Cleaned status values that count as still open.
OPEN_STATUSES = ("Unresolved", "Under Investigation")
RESOLVED_STATUS = "Resolved"

# Sector standardisation: the first LIKE pattern matching the lower-cased
# sector sets the canonical name; unmatched sectors keep their raw value.
SECTOR_RULES = [
    ("%banking%", "Banking"),
    ("%education%", "Education"),
    ("%fintech%", "Fintech"),
    ("%government%", "Government"),
    ("%healthcare%", "Healthcare"),
    ("%oil%gas%", "Oil & Gas"),
    ("%telecom%", "Telecom"),
]

# City repair after trimming and sentence case.
CITY_RULES = [("%ile%", "Ile-Ife")]

# Status repair after sentence case.
STATUS_RULES = [("%under%investigation%", "Under Investigation")]

# Dimension tables that do not grow with the fact table; joins may broadcast
# them once their row count is checked against this bound.
SMALL_DIMENSION_MAX_ROWS = 100_000


@dataclass(frozen=True)
class Model:
    """The four-table star schema: incidents and their three dimensions."""

    incidents: DataFrame
    organizations: DataFrame
    attack_types: DataFrame
    response_teams: DataFrame

    def with_(self, **tables: DataFrame) -> Model:
        """Return a copy with some tables replaced."""
        return replace(self, **tables)
