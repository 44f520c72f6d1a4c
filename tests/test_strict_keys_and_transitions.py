"""Hand-worked answers for strict key checks and changes of status."""

import datetime as dt

import pytest
from breachboard.operators import quality
from tests.fixtures import GOLDEN_INCIDENTS, GOLDEN_TEAMS, incident, make_model


def test_strict_keys_stop_at_orphans_and_repeated_parents(spark):
    assert quality.check_foreign_keys(make_model(spark), strict=True).count() == 3
    absent = [*GOLDEN_INCIDENTS, incident(90, org=None, attack=None, team=None)]
    quality.check_foreign_keys(make_model(spark, incidents=absent), strict=True)
    orphan = make_model(spark, incidents=[*GOLDEN_INCIDENTS, incident(90, team=77), incident(90, team=77)])
    assert dict(map(tuple, quality.check_foreign_keys(orphan).collect()))["fk_incidents_team"] == 2
    with pytest.raises(ValueError, match="fk_incidents_team"):
        quality.check_foreign_keys(orphan, strict=True)
    with pytest.raises(ValueError, match="duplicate parent keys: True"):
        quality.check_foreign_keys(make_model(spark, teams=[*GOLDEN_TEAMS, GOLDEN_TEAMS[0]]), strict=True)
