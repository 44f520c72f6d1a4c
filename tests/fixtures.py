"""Small hand-made star schemas for exact, hand-checked expectations.

All organisations, teams, attacks and incidents here are invented for the
tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from breachboard.model import (
    ATTACK_TYPES_SCHEMA,
    INCIDENTS_SCHEMA,
    ORGANIZATIONS_SCHEMA,
    RESPONSE_TEAMS_SCHEMA,
    Model,
)


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def M(s: str | None) -> Decimal | None:
    return None if s is None else Decimal(s)


# incident_id, date, org, attack, severity, status, loss, users, hours, team
GOLDEN_INCIDENTS = [
    (1, D("2019-01-07"), 1, 1, "HIGH", "resolved", M("100.00"), 10, 5.0, 1),
    (2, D("2020-01-15"), 1, 1, "low", "RESOLVED", M("200.00"), 20, 6.0, 1),
    (2, D("2020-01-15"), 1, 1, "low", "RESOLVED", M("200.00"), 20, 6.0, 1),
    (3, D("2021-03-01"), 1, 2, "High", "unresolved", M("0.00"), None, -4.0, 1),
    (4, D("2022-01-10"), 1, 2, "critical", "UNDER INVESTIGATION", M("300.00"), 5, None, 1),
    (5, D("2023-06-30"), 1, 3, "Medium", "Resolved", None, 15, 2.0, 2),
    (6, D("2024-01-01"), 1, 1, "High", "under_investigation", M("250.00"), 50, None, 2),
    (7, D("2024-02-29"), 2, 2, "Low", "Unresolved", M("100.00"), 100, None, 2),
    (8, D("2024-01-20"), 3, 3, "Low", "Resolved", M("30.00"), 1, 3.0, 3),
    (9, D("2024-02-02"), 3, 3, "Low", "Resolved", M("20.00"), 2, 1.0, 3),
]

GOLDEN_ORGANIZATIONS = [
    (1, "Acme Bank", "BANKING", "lagos "),
    (2, "Bolt Pay", "fintech", "ILE-IFE"),
    (3, "Crude Co", "oil and gas", "Port Harcourt"),
    (4, "Dormant Ltd", "Retail", "Kano"),
]

GOLDEN_ATTACKS = [
    (1, "Phishing", "Fake messages", "High"),
    (2, "Ransomware", "Locked files", "Critical"),
    (3, "DDoS", "Traffic flood", "Medium"),
]

GOLDEN_TEAMS = [
    (1, "T1", "Lagos", "Active"),
    (2, "T2", "Lagos", "Active"),
    (3, "T3", "Abuja", "Active"),
    (4, "T4", "Kano", "Active"),
]


def make_model(
    spark: SparkSession,
    incidents=GOLDEN_INCIDENTS,
    organizations=GOLDEN_ORGANIZATIONS,
    attacks=GOLDEN_ATTACKS,
    teams=GOLDEN_TEAMS,
) -> Model:
    return Model(
        incidents=spark.createDataFrame(list(incidents), INCIDENTS_SCHEMA),
        organizations=spark.createDataFrame(list(organizations), ORGANIZATIONS_SCHEMA),
        attack_types=spark.createDataFrame(list(attacks), ATTACK_TYPES_SCHEMA),
        response_teams=spark.createDataFrame(list(teams), RESPONSE_TEAMS_SCHEMA),
    )


def incident(i, date="2024-01-01", org=1, attack=1, severity="High", status="Resolved",
             loss="10.00", users=1, hours=1.0, team=1):
    return (i, None if date is None else D(date), org, attack, severity, status, M(loss), users, hours, team)
