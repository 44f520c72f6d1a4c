"""Hand-worked answers for a ten-row fixture: every cleaning step and report."""

from decimal import Decimal

import pytest

from breachboard.operators import cleaning, quality, reports
from tests.fixtures import make_model


@pytest.fixture(scope="module")
def raw(spark):
    return make_model(spark)


@pytest.fixture(scope="module")
def m(raw):
    return cleaning.clean_model(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_foreign_keys_hold(raw):
    assert sorted(rows(quality.check_foreign_keys(raw))) == [
        ("fk_incidents_attack", 0),
        ("fk_incidents_org", 0),
        ("fk_incidents_team", 0),
    ]


def test_duplicates_and_dedup(raw):
    dup = quality.find_duplicates(raw.incidents).collect()
    assert [(r.incident_id, r.rn) for r in dup] == [(2, 2)]
    assert quality.deduplicate(raw.incidents).count() == 9


def test_sector_and_city_cleaning(m):
    got = {r.org_id: (r.sector, r.city) for r in m.organizations.collect()}
    assert got == {
        1: ("Banking", "Lagos"),
        2: ("Fintech", "Ile-Ife"),
        3: ("Oil & Gas", "Port harcourt"),
        4: ("Retail", "Kano"),
    }


def test_status_and_severity_cleaning(m):
    status = dict(rows(m.incidents.groupBy("status").count()))
    assert status == {"Resolved": 5, "Unresolved": 2, "Under Investigation": 2}
    severity = dict(rows(m.incidents.groupBy("severity").count()))
    assert severity == {"Low": 4, "High": 3, "Critical": 1, "Medium": 1}


def test_loss_share_by_status(m):
    assert dict(rows(reports.loss_share_by_status(m))) == {
        "Resolved": 35.0,
        "Unresolved": 10.0,
        "Under Investigation": 55.0,
    }


def test_top_resolving_teams_in_order(m):
    assert rows(reports.top_resolving_teams(m)) == [("T1", 2), ("T3", 2), ("T2", 1)]


def test_most_affected_org_breaks_tie_by_name(m):
    assert rows(reports.most_affected_orgs(m)) == [("Acme Bank", 100)]


def test_sector_loss_vs_average(m):
    got = rows(reports.sector_loss_vs_average(m))
    assert [(s, f, d, st) for s, f, _, d, st in got] == [
        ("Banking", 850.0, 516.67, "Above Average"),
        ("Fintech", 100.0, -233.33, "Below Average"),
        ("Oil & Gas", 50.0, -283.33, "Below Average"),
    ]
    assert all(abs(avg - 1000 / 3) < 1e-6 for _, _, avg, _, _ in got)


def test_attack_loss_growth(m):
    assert rows(reports.attack_loss_growth(m)) == [
        ("DDoS", 2023, None, None, None),
        ("DDoS", 2024, 50.0, None, None),
        ("Phishing", 2019, 100.0, None, 150.0),
        ("Phishing", 2020, 200.0, 100.0, 150.0),
        ("Phishing", 2024, 250.0, 200.0, 150.0),
        ("Ransomware", 2021, 0.0, None, None),
        ("Ransomware", 2022, 300.0, 0.0, None),
        ("Ransomware", 2024, 100.0, 300.0, None),
    ]


def test_peak_month_per_year_keeps_ties(m):
    assert sorted(rows(reports.peak_month_per_year(m))) == sorted(
        [
            ("January", 2019, 1, 1),
            ("January", 2020, 1, 1),
            ("March", 2021, 1, 1),
            ("January", 2022, 1, 1),
            ("June", 2023, 1, 1),
            ("January", 2024, 2, 1),
            ("February", 2024, 2, 1),
        ]
    )


def test_persistent_targets(m):
    assert rows(reports.persistent_targets(m)) == [("Acme Bank", 6)]


def test_unrecovered_exposure(m):
    assert rows(reports.unrecovered_exposure(m)) == [
        ("Banking", Decimal("550.00"), Decimal("850.00"), 64.71, 1),
        ("Fintech", Decimal("100.00"), Decimal("100.00"), 100.0, 2),
    ]


def test_overloaded_cities_uses_integer_arithmetic(m):
    assert rows(reports.overloaded_cities(m)) == [("Lagos", 2, 3)]


def test_flat_incidents(m):
    flat = reports.flat_incidents(m)
    assert len(flat.columns) == 19
    got = flat.collect()
    assert len(got) == 9
    one = [r for r in got if r.incident_id == 1][0]
    assert (one.year, one.month, one.day) == (2019, 1, "Monday")
    assert flat.sparkSession.table("full_spreadsheet").count() == 9


def test_kpis(m):
    assert rows(reports.kpi_summary(m)) == [(9, 1000.0, 3, 3, 3, 125.0)]
    assert rows(reports.kpi_rates(m)) == [(35.0, 65.0)]


def test_kpi_mean_with_filled_losses(raw):
    filled = cleaning.clean_model(raw, fill_missing_values=True)
    assert rows(reports.kpi_summary(filled))[0][5] == 111.11


def test_cleaning_is_idempotent(m):
    again = cleaning.clean_model(m)
    assert sorted(rows(again.incidents)) == sorted(rows(m.incidents))
    assert sorted(rows(again.organizations)) == sorted(rows(m.organizations))


def test_pivot_summary(m):
    got = {r.sector: r for r in reports.pivot_summary(reports.flat_incidents(m)).collect()}
    assert got["Banking"].y2019 == Decimal("100.00")
    assert got["Banking"].y2023 is None
    assert got["Oil & Gas"].y2024 == Decimal("50.00")


def test_key_findings(m):
    got = {r.finding: (r.subject, r.value) for r in reports.key_findings(m).collect()}
    assert got["top_sector"] == ("Banking", 850.0)
    assert got["peak_month"] == ("January", 4.0)
    assert got["unrecovered_total"] == ("All sectors", 650.0)
    assert got["fastest_growing_attack"] == ("Phishing", 150.0)
    assert got["most_loaded_city"] == ("Lagos", 3.0)
    assert got["most_persistent_target"] == ("Acme Bank", 6.0)
