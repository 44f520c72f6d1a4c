"""Hand-computed answers for response targets and re-sent files."""

import datetime as dt
from breachboard.operators.analytics import team_response_sla
from tests.fixtures import incident, make_model


def test_team_response_sla(spark):
    incidents = [
        incident(1, hours=48.0), incident(2, hours=48.25), incident(3, hours=-1.0), incident(4, hours=None),
        incident(5, hours=float("nan")), incident(6, hours=0.0), incident(7, severity="Med"),
        incident(8, status="Unresolved"), incident(9, team=99), incident(10, severity="Low", hours=None),
        incident(11, team=None),
    ]
    got = sorted(map(tuple, team_response_sla(make_model(spark, incidents)).collect()))
    assert got == [
        (1, "T1", "High", 48, 6, 3, 2, 66.67),
        (1, "T1", "Low", 120, 1, 0, 0, None),
        (1, "T1", "Med", None, 1, 1, None, None),
    ]
