"""Column-level building blocks: cleansing rules and calendar arithmetic.

Each function takes and returns :class:`pyspark.sql.Column` objects built
from Spark's own expressions, so they stay inside whole-stage code
generation.
"""

from tiermart.functions.cleansing import (
    decode_codes,
    default_nulls,
    expand_aliases,
    null_future_dates,
    parse_int_date,
    prefer_source,
    remove_separator,
    repair_amount,
    repair_price,
    strip_prefix,
    to_calendar_date,
    trim_spaces,
    unify_synonyms,
)
from tiermart.functions.dates import calendar_months_between, calendar_years_between

__all__ = [
    "calendar_months_between",
    "calendar_years_between",
    "decode_codes",
    "default_nulls",
    "expand_aliases",
    "null_future_dates",
    "parse_int_date",
    "prefer_source",
    "remove_separator",
    "repair_amount",
    "repair_price",
    "strip_prefix",
    "to_calendar_date",
    "trim_spaces",
    "unify_synonyms",
]
