"""Arithmetic helpers with SQL-report semantics: percentages that return NULL
instead of failing on a zero or missing divisor, half-away-from-zero rounding,
truncating integer division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` as a double; NULL when either side is NULL or
    the whole is 0."""
    p = _col(part).cast("double")
    w = _col(whole).cast("double")
    return F.when(w != 0, p / w * F.lit(100.0))


def rounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` rounded to 2 places, halves away from zero.

    The quotient is formed in whole numbers, since a double just below a half
    would be rounded down. Both sides are whole numbers or amounts with at most
    2 places. NULL when either side is NULL or the whole is 0.
    """
    p, w = ((_col(c).cast("decimal(30,2)") * 100).cast("decimal(32,0)") for c in (part, whole))
    places = F.call_function("div", F.abs(p) * 20000 + F.abs(w), F.nullif(F.abs(w) * 2, F.lit(0)))
    return F.signum(p) * F.signum(w) * places / 100


def integer_divide(a: str, b: str) -> Column:
    """Integral division of two named columns, truncating toward zero; NULL
    when the divisor is 0 or either side is NULL."""
    return F.when(F.col(b) != 0, F.expr(f"`{a}` div `{b}`"))
