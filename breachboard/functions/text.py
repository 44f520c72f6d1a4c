"""String expressions used by cleaning. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove U+0020 spaces from both ends; tabs and inner spaces stay."""
    return F.trim(_col(c))


def sentence_case(c: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case the rest.

    Trailing spaces are removed first, leading spaces stay (so ``' High'``
    becomes ``' high'``). Unlike ``initcap`` only the first character is
    capitalised: ``'Port Harcourt'`` becomes ``'Port harcourt'``. NULL stays
    NULL and the empty string stays empty.
    """
    trimmed = F.rtrim(_col(c))
    return F.concat(
        F.upper(F.substring(trimmed, 1, 1)),
        F.lower(F.substring(trimmed, 2, 2_147_483_647)),
    )


def first_matching_rule(
    c: ColumnOrName, rules: Sequence[tuple[str, str]], lowercase: bool = True
) -> Column:
    """Replace a value by the label of the first LIKE pattern it matches.

    ``rules`` is an ordered list of ``(pattern, label)``; ``%`` matches any
    run of characters. Matching is on the lower-cased value when
    ``lowercase`` is set. A value no rule matches, and NULL, stays as it is.
    """
    value = _col(c)
    probe = F.lower(value) if lowercase else value
    expr = None
    for pattern, label in rules:
        cond = probe.like(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return value if expr is None else expr.otherwise(value)
