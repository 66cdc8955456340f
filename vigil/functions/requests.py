"""Field checks for scoring requests posted as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil import spec

# An integer field, once trimmed: an optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_missing(c: str) -> Column:
    """NULL or empty text.  Whitespace-only text counts as present."""
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def parse_int(c: str) -> Column:
    """The trimmed text as a 32-bit integer, NULL when it is not one."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def field_error(c: str, integer: bool) -> Column:
    """``'<field>:missing'``, ``'<field>:not_integer'`` or NULL when the field passes."""
    check = F.when(is_missing(c), F.lit(f"{c}:missing"))
    if integer:
        check = check.when(parse_int(c).isNull(), F.lit(f"{c}:not_integer"))
    return check


def request_errors(fields=spec.REQUEST_FIELDS, integer_fields=spec.INTEGER_FIELDS) -> Column:
    """All failing fields of a request, in field order; empty when the request is valid."""
    return F.array_compact(F.array(*[field_error(c, c in integer_fields) for c in fields]))
