"""Parsing delivered incident lines into typed rows.

The feed stores each line of each delivered CSV file as text. Parsing is a
pure projection built from Spark's regular-expression and cast functions, so
it runs inside generated code on every executor and works the same on a batch
DataFrame and on a streaming one.

Rules for a line, in order:

* one trailing carriage return is dropped;
* an empty line or the header line is skipped (kind ``blank`` / ``header``);
* the rest splits on commas; a field wholly enclosed in double quotes loses
  them and may hold commas, and a quote anywhere else is ordinary text;
* the line is ``valid`` when it has exactly 10 fields, field 1 is an integer,
  field 2 a real calendar date written ``yyyy-MM-dd``, fields 3, 4, 8 and 10
  are empty or integers, field 7 is empty or a decimal with at most two
  fraction digits and field 9 is empty or a number; otherwise it is
  ``malformed`` and ``reason`` names the first rule it breaks.

Empty fields are NULL; severity and status keep their case and spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachboard.model import INCIDENT_COLUMNS

HEADER = (
    "incident_id,incident_date,org_id,attack_type_id,severity,status,"
    "financial_loss_ngn,affected_users,resolution_time_hours,team_id"
)

# A field and the comma before it: wholly enclosed in quotes, up to a quote that
# a comma or the end follows, or free of commas. Quotes elsewhere are plain text.
_FIELD = r'(?s),("[^"]*+(?:"(?!,|\z)[^"]*+)*+"(?=,|\z)|[^,]*+)'
_QUOTED = r'(?s)\A"(.*)"\z'
_INTEGER = r"\A-?[0-9]+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONEY = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

LINE_KEY = ["file_name", "received_at", "line_no"]
PARSED_COLUMNS = LINE_KEY + INCIDENT_COLUMNS


def _integer_ok(f: Column) -> Column:
    return f.isNull() | (f.rlike(_INTEGER) & f.try_cast("bigint").isNotNull())


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Add ``kind``, ``reason`` and the ten typed incident columns to feed
    rows (``file_name``, ``line_no``, ``line``, ``received_at``).

    Work is staged in separate columns (text, fields, reason, kind) so that
    each regular expression runs once per line.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), "__text"), F.lit(_FIELD), F.lit(1)),
        lambda x: F.regexp_replace(x, _QUOTED, "$1"),
    )
    staged = feed.withColumn("__text", text).withColumn("__fields", fields)
    staged = staged.select(
        "*",
        F.size("__fields").alias("__n"),
        *[F.nullif(F.get(F.col("__fields"), i - 1), F.lit("")).alias(f"__f{i}") for i in range(1, 11)],
    ).withColumn("__date", F.try_to_date(F.col("__f2"), "yyyy-MM-dd"))
    f = {i: F.col(f"__f{i}") for i in range(1, 11)}
    checks = [
        ("field_count", F.col("__n") == 10),
        ("incident_id", f[1].isNotNull() & _integer_ok(f[1])),
        (
            "incident_date",
            f[2].isNotNull()
            & f[2].rlike(_DATE)
            & F.col("__date").isNotNull()
            & (F.date_format(F.col("__date"), "yyyy-MM-dd") == f[2]),
        ),
        ("org_id", _integer_ok(f[3])),
        ("attack_type_id", _integer_ok(f[4])),
        (
            "financial_loss_ngn",
            f[7].isNull() | (f[7].rlike(_MONEY) & f[7].try_cast("decimal(18,2)").isNotNull()),
        ),
        ("affected_users", _integer_ok(f[8])),
        ("resolution_time_hours", f[9].isNull() | (f[9].rlike(_NUMBER) & f[9].try_cast("double").isNotNull())),
        ("team_id", _integer_ok(f[10])),
    ]
    reason = None
    for name, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        reason = F.when(cond, F.lit(f"bad_{name}")) if reason is None else reason.when(cond, F.lit(f"bad_{name}"))
    kind = (
        F.when(F.col("__text") == "", F.lit("blank"))
        .when(F.col("__text") == HEADER, F.lit("header"))
        .when(F.col("__reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )
    staged = staged.withColumn("__reason", reason).withColumn("kind", kind)
    is_valid = F.col("kind") == "valid"
    typed = {
        "incident_id": f[1].try_cast("bigint"),
        "incident_date": F.col("__date"),
        "org_id": f[3].try_cast("bigint"),
        "attack_type_id": f[4].try_cast("bigint"),
        "severity": f[5],
        "status": f[6],
        "financial_loss_ngn": f[7].try_cast("decimal(18,2)"),
        "affected_users": f[8].try_cast("bigint"),
        "resolution_time_hours": f[9].try_cast("double"),
        "team_id": f[10].try_cast("bigint"),
    }
    out = [
        *[F.col(c) for c in feed.columns],
        F.col("kind"),
        F.when(F.col("kind") == "malformed", F.col("__reason")).alias("reason"),
        *[F.when(is_valid, expr).alias(name) for name, expr in typed.items()],
    ]
    # Emitting the row through a generator stops later filters (on kind, for
    # instance) from being pushed below the parse, where the optimizer would
    # repeat the field split inside the filter for every field reference.
    return staged.select(F.inline(F.array(F.struct(*out))))


@dataclass(frozen=True)
class IngestedFeed:
    """Result of parsing a batch of delivered lines."""

    lines: DataFrame  # every distinct delivered line with kind and reason
    valid: DataFrame  # one typed row per distinct valid line
    malformed: DataFrame  # file, arrival, line number, text and reason


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (file_name, received_at, line_no): rows that agree on that
    key are copies of one delivery, so a plain ``distinct`` (a hash
    aggregation with map-side combining) removes them."""
    return feed.select("file_name", "line_no", "line", "received_at").distinct()


def ingest_feed(feed: DataFrame) -> IngestedFeed:
    lines = parse_feed_lines(distinct_deliveries(feed))
    valid = lines.where(F.col("kind") == "valid").select(*PARSED_COLUMNS)
    malformed = lines.where(F.col("kind") == "malformed").select(
        *LINE_KEY, "line", "reason"
    )
    return IngestedFeed(lines=lines, valid=valid, malformed=malformed)
