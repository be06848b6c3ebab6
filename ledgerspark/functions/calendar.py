"""Calendar expressions on timestamp-without-time-zone columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(ts: str | Column) -> Column:
    """Calendar year as int; null for a null date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.year(ts)


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")
