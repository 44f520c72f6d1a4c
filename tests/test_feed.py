"""Feed parsing, delivery audit, merge and lateness against plain-Python
brute force and hand-made lines."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from breachboard.model import FEED_SCHEMA
from breachboard.sources.feed import HEADER, ingest_feed, parse_feed_lines
from breachboard.sources.tables import read_feed
from tests import feed_reference as ref
from tests.rowcompare import diff_rows

AT = dt.datetime(2024, 3, 5, 10, 0, 0)


def feed_rows(spark, lines, name="f.csv", at=AT):
    return spark.createDataFrame([(name, i + 1, line, at) for i, line in enumerate(lines)], FEED_SCHEMA)


def test_line_rules(spark):
    # Lines invented for the test, one per rule.
    lines = [
        HEADER + "\r",
        "",
        "\r",
        '11,2024-03-01,5,2,"High",  Resolved ,"1,234.50",7,2.5,3\r',
        "12,2024-02-30,5,2,High,Resolved,10.00,7,2.5,3",
        "13,01/03/2024,5,2,High,Resolved,10.00,7,2.5,3",
        "INC-14,2024-03-01,5,2,High,Resolved,10.00,7,2.5,3",
        "15,2024-03-01,5,2,High,Resolved,N/A,7,2.5,3",
        "16,2024-03-01,5,2,High,Resolved,10.123,7,2.5,3",
        "17,2024-03-01,5,2,High,Resolved,10.00,7,2.5",
        "18,2024-03-01,5,2,High,Resolved,10.00,7,2.5,3,extra",
        "19,2024-03-01,,,,,,,,",
        "20,2024-03-01,5,2,High,Resolved,10,7,1e1,3\r\r",
    ]
    got = {r.line_no: r for r in parse_feed_lines(feed_rows(spark, lines)).collect()}
    kinds = [got[i].kind for i in range(1, len(lines) + 1)]
    assert kinds == ["header", "blank", "blank", "malformed", "malformed", "malformed", "malformed",
                     "malformed", "malformed", "malformed", "malformed", "valid", "malformed"]
    assert got[4].reason == "bad_financial_loss_ngn"
    assert got[5].reason == "bad_incident_date"
    assert got[7].reason == "bad_incident_id"
    assert got[10].reason == "bad_field_count"
    empty = got[12]
    assert (empty.incident_id, empty.org_id, empty.severity, empty.financial_loss_ngn) == (19, None, None, None)


def test_quoted_fields_keep_commas_and_spaces(spark):
    lines = ['21,2024-03-01,5,2," High ","Under, investigation",1234.5,7,,3']
    r = ingest_feed(feed_rows(spark, lines)).valid.first()
    assert (r.severity, r.status, r.financial_loss_ngn, r.resolution_time_hours) == (
        " High ", "Under, investigation", Decimal("1234.50"), None)


def test_repeated_deliveries_count_once(spark):
    lines = ["31,2024-03-01,5,2,High,Resolved,10.00,7,2.5,3"]
    twice = feed_rows(spark, lines).unionByName(feed_rows(spark, lines))
    resent = feed_rows(spark, lines, name="f_resend.csv")
    assert ingest_feed(twice.unionByName(resent)).valid.count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_dir, folder):
    table = pq.read_table(str(data_dir / folder / "incident_feed.parquet")).to_pylist()
    seen, want = set(), []
    for row in table:
        key = (row["file_name"], row["received_at"], row["line_no"])
        if key in seen:
            continue
        seen.add(key)
        kind, typed = ref.parse(row["line"])
        if kind == "valid":
            want.append((row["file_name"], row["received_at"], row["line_no"], *typed))
    got = ingest_feed(read_feed(spark, str(data_dir / folder))).valid.collect()
    assert not diff_rows(got, want)


def test_quotes_inside_a_field_are_text(spark):
    """Lines made up for the test: lone, doubled and enclosing quotes."""
    tails = ['Res"olved', '"Re,solved"', '"Re"solved"', '"', '"a,b', 'x"y"']
    lines = [f"{k},2024-03-01,5,2,High,{t},10.00,7,5,3" for k, t in enumerate(tails, 1)]
    got = {r.incident_id: r.status for r in parse_feed_lines(feed_rows(spark, lines)).where("kind = 'valid'").collect()}
    assert got == {1: 'Res"olved', 2: "Re,solved", 3: 'Re"solved', 4: '"', 6: 'x"y"'}
