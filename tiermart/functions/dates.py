"""Calendar arithmetic that counts boundaries rather than elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_months_between(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February is one month, unlike ``months_between``.
    NULL when either side is NULL.
    """
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def calendar_years_between(start: Column, end: Column) -> Column:
    """Difference of calendar years, ignoring month and day (an age in years)."""
    return F.year(end) - F.year(start)
