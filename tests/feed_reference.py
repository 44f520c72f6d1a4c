"""A plain-Python parser of delivered feed lines, written independently of
the Spark one, used as the brute-force answer in tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

HEADER = (
    "incident_id,incident_date,org_id,attack_type_id,severity,status,"
    "financial_loss_ngn,affected_users,resolution_time_hours,team_id"
)
INT = re.compile(r"-?[0-9]+")
MONEY = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def split_fields(text: str) -> list[str]:
    """Take one field after another: enclosed in quotes, or up to a comma."""
    fields, at = [], 0
    while True:
        ends = [k for k in range(at + 1, len(text)) if text[k] == '"' and text[k + 1 : k + 2] in ("", ",")]
        if text[at : at + 1] == '"' and ends:
            fields.append(text[at + 1 : ends[0]])
            at = ends[0] + 1
        else:
            end = text.find(",", at)
            end = len(text) if end < 0 else end
            fields.append(text[at:end])
            at = end
        if at >= len(text):
            return fields
        at += 1


def _int(f):
    return f is None or (INT.fullmatch(f) is not None and -(2**63) <= int(f) < 2**63)


def parse(line: str):
    """Return (kind, typed tuple or None)."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    if text == HEADER:
        return "header", None
    f = [x if x != "" else None for x in split_fields(text)]
    if len(f) != 10:
        return "malformed", None
    if f[0] is None or not _int(f[0]):
        return "malformed", None
    try:
        if f[1] is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[1]):
            raise ValueError
        date = dt.date.fromisoformat(f[1])
    except ValueError:
        return "malformed", None
    if not (_int(f[2]) and _int(f[3])):
        return "malformed", None
    if f[6] is not None and (not MONEY.fullmatch(f[6]) or len(f[6].lstrip("-").split(".")[0]) > 16):
        return "malformed", None
    if not _int(f[7]):
        return "malformed", None
    if f[8] is not None and not NUMBER.fullmatch(f[8]):
        return "malformed", None
    if not _int(f[9]):
        return "malformed", None

    def i(x):
        return None if x is None else int(x)

    return "valid", (
        int(f[0]), date, i(f[2]), i(f[3]), f[4], f[5],
        None if f[6] is None else Decimal(f[6]).quantize(Decimal("0.01")),
        i(f[7]), None if f[8] is None else float(f[8]), i(f[9]),
    )
