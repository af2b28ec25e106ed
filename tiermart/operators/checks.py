"""Data-quality checks. Each returns the violating rows; an empty result passes.

A predicate that evaluates to NULL is not a violation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or repeat, with ``row_count``: their number of rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull())


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring more than once, with ``duplicate_count``."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
    return counts.where(F.col("duplicate_count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def untrimmed(col: Column | str) -> Column:
    """True when a value differs from itself without outer U+0020 spaces."""
    c = _c(col)
    return F.coalesce(c != F.trim(c), F.lit(False))


def check_trimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has leading or trailing spaces."""
    return df.where(_any([untrimmed(c) for c in cols]))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is negative or NULL; 0 passes."""
    return df.where((F.col(col) < 0) | F.col(col).isNull())


def check_date_order(df: DataFrame, earlier: str, laters: Sequence[str]) -> DataFrame:
    """Rows where ``earlier`` falls after any of ``laters``; equal dates pass."""
    return df.where(_any([F.coalesce(F.col(earlier) > F.col(l), F.lit(False)) for l in laters]))


def int_date_invalid(col: Column | str, lo: int = 19000101, hi: int = 20500101) -> Column:
    """True for a raw ``yyyymmdd`` number that is at most 0, not 8 digits long or out of range."""
    c = _c(col)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return F.coalesce(bad, F.lit(False))


def check_int_date(df: DataFrame, col: str, lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Raw integer dates that cannot be valid; the value is shown with 0 as NULL."""
    return df.where(int_date_invalid(col, lo, hi)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def amount_inconsistent(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """True when amount differs from quantity times price or any of them is NULL or not positive."""
    a, q, p = _c(amount), _c(quantity), _c(price)
    differs = F.coalesce(a != q.cast("bigint") * p, F.lit(False))
    missing = a.isNull() | q.isNull() | p.isNull()
    not_positive = F.coalesce((a <= 0) | (q <= 0) | (p <= 0), F.lit(False))
    return differs | missing | not_positive


def check_amount(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples of inconsistent lines, sorted, NULLs first."""
    return (
        df.where(amount_inconsistent(amount, quantity, price))
        .select(amount, quantity, price)
        .distinct()
        .orderBy(*[F.col(c).asc_nulls_first() for c in (amount, quantity, price)])
    )


def date_out_of_range(col: Column | str, lo: dt.date, hi: dt.date) -> Column:
    """True for a date before ``lo`` or after ``hi``; NULL is no violation."""
    c = _c(col)
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))


def check_date_range(df: DataFrame, col: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Distinct dates outside ``[lo, hi]``."""
    return df.where(date_out_of_range(col, lo, hi)).select(col).distinct()


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_pk"), "left_anti")


def value_domains(tables: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct values of the given columns as ``(column_name, value)`` rows, NULL included."""
    parts = []
    for df, cols in tables:
        for c in cols:
            parts.append(
                df.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).distinct()
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
