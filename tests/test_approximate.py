"""Approximate reports stay within their stated error of the exact answer."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tiermart.plans import reports
from tiermart.plans.gold import Star
from tiermart.sources import read_feed_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def star(spark, request):
    return Star(read_feed_tables(spark, os.path.join(data_root(), request.param)), dt.date(2026, 1, 1))


def test_approx_order_counts(star):
    approx = reports.approx_order_counts(star.fact_sales).first()
    exact = reports.order_counts(star.fact_sales).first()
    assert approx.order_lines == exact.order_lines
    assert abs(approx.approx_total_orders - exact.total_orders) <= 0.05 * exact.total_orders


def test_approx_customers_by_country(star):
    approx = {r.country: r.approx_customers for r in reports.approx_customers_by_country(star.fact_sales, star.dim_customers).collect()}
    joined = star.fact_sales.join(star.dim_customers.select("customer_key", "country"), "customer_key", "left")
    exact = {r.country: r.n for r in joined.groupBy("country").agg(F.count_distinct("customer_key").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(approx[country] - n) <= (2 if n < 40 else 0.05 * n), country


def test_sales_amount_quantiles(star):
    values = sorted(r[0] for r in star.fact_sales.select("sales_amount").collect() if r[0] is not None)
    n = len(values)
    got = reports.sales_amount_quantiles(star.fact_sales).collect()
    assert [r.level for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        lo = values.index(r.sales_amount) + 1
        hi = n - values[::-1].index(r.sales_amount)
        target = r.level * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.level, r.sales_amount, lo, hi, target)
