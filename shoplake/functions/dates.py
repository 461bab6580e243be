"""Calendar helpers. Days and months are UTC; the session zone is pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(c) -> Column:
    """Calendar date of a timestamp in the session zone (UTC)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
