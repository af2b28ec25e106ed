"""Cleansing rules on hand-built rows, including the awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiermart.functions import (
    calendar_months_between,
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
    unify_synonyms,
)
from tiermart.plans.silver import COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


# raw amount, quantity, raw price -> repaired amount, repaired price
REPAIRS = [
    (100, 2, 50, 100, 50),
    (None, 2, 50, 100, 50),
    (0, 2, 50, 100, 50),
    (-100, 2, 50, 100, 50),
    (90, 2, 50, 100, 50),
    (100, 2, None, 100, 50),
    (100, 2, -50, 100, 50),
    (90, 2, -50, 100, 45),
    (-100, 2, -50, 100, -50),
    (100, 2, 0, 0, 50),
    (None, 2, None, None, None),
    (100, 0, None, 100, None),
    (10, 3, None, 10, 3),
    (-7, 2, None, None, -3),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "a int, q int, p int")
    got = df.select(repair_amount("a", "q", "p"), repair_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [r[3:] for r in REPAIRS]


def test_price_as_double_without_integer_math(spark):
    df = spark.createDataFrame([(10, 3, None)], "a int, q int, p int")
    assert values(df, repair_price("a", "q", "p", integer_math=False))[0] == pytest.approx(10 / 3)


def test_decode_codes(spark):
    df = one_col(spark, [" s ", "M", "x", "", None])
    assert values(df, decode_codes("v", MARITAL_STATUS)) == ["Single", "Married", "n/a", "n/a", "n/a"]
    assert values(one_col(spark, ["Female"]), decode_codes("v", CRM_GENDER)) == ["n/a"]


def test_unify_synonyms(spark):
    df = one_col(spark, [" female ", "m", "?", "MALE", None])
    assert values(df, unify_synonyms("v", ERP_GENDER)) == ["Female", "Male", "n/a", "Male", "n/a"]


def test_expand_aliases(spark):
    df = one_col(spark, ["DE", "USA ", "  ", None, " Peru ", "de", " DE"])
    assert values(df, expand_aliases("v", COUNTRY_ALIASES)) == [
        "Germany", "United States", "n/a", "n/a", "Peru", "de", " DE"
    ]


def test_strip_prefix_and_separator(spark):
    df = one_col(spark, ["NASCU01", "CUNAS01", "NASNAS1", None])
    assert values(df, strip_prefix("v", "NAS")) == ["CU01", "CUNAS01", "NAS1", None]
    assert values(one_col(spark, ["CU-0-1"]), remove_separator("v", "-")) == ["CU01"]


def test_default_nulls_keeps_negatives(spark):
    assert values(one_col(spark, [None, -4], "int"), default_nulls("v", 0)) == [0, -4]


def test_parse_int_date(spark):
    df = one_col(spark, [20240229, 0, 1234, None, 20230231, -20240101], "int")
    assert values(df, parse_int_date("v")) == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_parse_int_date_strict_raises(spark):
    with pytest.raises(Exception):
        one_col(spark, [20230231], "int").select(parse_int_date("v", strict=True)).collect()


def test_null_future_dates(spark):
    as_of = dt.date(2026, 1, 1)
    df = one_col(spark, [as_of, dt.date(2026, 1, 2), dt.date(1899, 12, 31)], "date")
    assert values(df, null_future_dates("v", as_of)) == [as_of, None, dt.date(1899, 12, 31)]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert values(df, prefer_source("a", "b")) == ["Male", "Female", "n/a"]


def test_calendar_months_count_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 2, 1))], "a date, b date")
    assert values(df, calendar_months_between(F.col("a"), F.col("b"))) == [1]
