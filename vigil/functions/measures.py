"""Parsing of the casualty measures, in their clean and raw readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clean reading of text counts: only ASCII digits and dots.  ``\z`` anchors
# at the very end, so a trailing newline does not sneak through.
CLEAN_COUNT_PATTERN = r"^[0-9.]+\z"
# Raw reading: an optional sign, digits with at most one dot, an optional exponent.
RAW_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_count_text(c) -> Column:
    """Text count as a non-negative double; anything not a plain number is 0.

    ``12000.0`` gives 12000 and ``007`` gives 7; ``-99``, ``1.2.3``, ``.``,
    `` 3``, ``+3``, ``1e3``, full-width digits, empty text and NULL give 0.
    """
    c = _col(c)
    return F.when(c.rlike(CLEAN_COUNT_PATTERN), F.coalesce(c.try_cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))


def clean_count_number(c) -> Column:
    """Numeric count with NULL and negative sentinels (-99, -9) turned into 0."""
    c = _col(c).cast("double")
    return F.when(c.isNull() | (c < 0), F.lit(0.0)).otherwise(c)


def raw_number_text(c) -> Column:
    """Raw reading of a text measure: a decimal number after trimming spaces, else NULL.

    Negatives and sentinels stay as they are.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(RAW_NUMBER_PATTERN), t.try_cast("double"))
