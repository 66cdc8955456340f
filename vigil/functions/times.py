"""Calendar days of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day(timestamp: str | Column) -> Column:
    """The UTC calendar day, whatever the session's time zone."""
    days = F.floor(F.unix_micros(timestamp) / F.lit(DAY_MICROS).cast("decimal(18,0)")).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
