"""Cleansing rules for raw CRM and ERP fields, as Column expressions.

Rules read raw values only; callers evaluate them in one ``select`` so that
a repaired column never feeds another repair.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(col))


def decode_codes(
    col: Column | str, mapping: Mapping[str, str], default: str = NOT_AVAILABLE
) -> Column:
    """Trim, upper-case and look up a code; anything else, NULL included, is ``default``."""
    key = F.upper(F.trim(_col(col)))
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def unify_synonyms(
    col: Column | str, groups: Mapping[str, Sequence[str]], default: str = NOT_AVAILABLE
) -> Column:
    """Like :func:`decode_codes`, with several accepted spellings per label."""
    key = F.upper(F.trim(_col(col)))
    expr = None
    for label, spellings in groups.items():
        cond = key.isin([s.upper() for s in spellings])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def expand_aliases(
    col: Column | str, aliases: Mapping[str, str], blank: str = NOT_AVAILABLE
) -> Column:
    """Open-domain standardisation: trim, map known aliases case-sensitively.

    Blank or NULL becomes ``blank``; any other value passes through trimmed.
    """
    trimmed = F.trim(_col(col))
    expr = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for alias, label in aliases.items():
        expr = expr.when(trimmed == F.lit(alias), F.lit(label))
    return expr.otherwise(trimmed)


def strip_prefix(col: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive); other values are unchanged."""
    c = _col(col)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_separator(col: Column | str, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(col), F.lit(sep), F.lit(""))


def default_nulls(col: Column | str, value) -> Column:
    """Replace NULL with ``value``; every other value, negatives included, is kept."""
    return F.coalesce(_col(col), F.lit(value))


def to_calendar_date(col: Column | str) -> Column:
    """Drop the time of day of a timestamp."""
    return _col(col).cast("date")


def parse_int_date(col: Column | str, strict: bool = False) -> Column:
    """Turn a ``yyyymmdd`` integer into a date.

    NULL, 0, negative numbers and numbers that are not 8 digits long give
    NULL. An 8-digit number that is no calendar date (20230231) gives NULL,
    or raises when ``strict`` is true. The lenient form splits the number
    arithmetically and validates month and day before building the date,
    which avoids formatting and parsing text for every row.
    """
    c = _col(col)
    if strict:
        text = c.cast("string")
        return F.when((c > 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    year = F.call_function("div", c, F.lit(10000))
    month = F.call_function("div", c, F.lit(100)) % 100
    day = c % 100
    eight_digits = (c >= 10_000_000) & (c <= 99_999_999)
    month_ok = (month >= 1) & (month <= 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        eight_digits & month_ok,
        F.when((day >= 1) & (day <= days_in_month), F.make_date(year, month, day)),
    )


def repair_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Line amount, recomputed as ``quantity * |price|`` when it is missing or wrong.

    The amount is replaced when it is NULL, at most 0, or differs from
    ``quantity * |price|``. A comparison with NULL is no difference, so a
    positive amount survives a NULL price. 64-bit arithmetic.
    """
    a = _col(amount).cast("bigint")
    expected = _col(quantity).cast("bigint") * F.abs(_col(price).cast("bigint"))
    bad = a.isNull() | (a <= 0) | F.coalesce(a != expected, F.lit(False))
    return F.when(bad, expected).otherwise(a)


def repair_price(
    amount: Column | str,
    quantity: Column | str,
    price: Column | str,
    integer_math: bool = True,
) -> Column:
    """Unit price, derived from the raw amount when it is NULL or not positive.

    The derived price is ``amount / quantity`` truncated toward zero on 64-bit
    integers (a double when ``integer_math`` is false). Quantity 0 or NULL,
    or a NULL amount, gives NULL instead of an error.
    """
    a = _col(amount).cast("bigint")
    q = F.nullif(_col(quantity).cast("bigint"), F.lit(0).cast("bigint"))
    p = _col(price).cast("bigint")
    if integer_math:
        # Spark's ``div`` is integral division truncating toward zero.
        derived = F.call_function("div", a, q)
        keep = p
    else:
        derived = a.cast("double") / q
        keep = p.cast("double")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(keep)


def null_future_dates(col: Column | str, as_of: dt.date | Column) -> Column:
    """A date after ``as_of`` becomes NULL; earlier dates, very old ones included, stay."""
    c = _col(col)
    limit = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(c <= limit, c)


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = NOT_AVAILABLE) -> Column:
    """Primary value unless it is ``unknown``; then the fallback; then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
