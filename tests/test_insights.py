"""Forecasts and likely buyers on the years that are known."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tiermart import commands
from tiermart.plans import insights


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_repeating_last_year(spark, folder):
    source = os.path.join(data_root(), folder)
    rows = commands.forecast_category_sales(spark, source).collect()
    star = commands.star(spark, source)
    named = star.fact_sales.join(star.dim_products.select("product_key", "category"), "product_key", "left").where("order_date IS NOT NULL")
    sold = {(r[0], r[1], r[2]): r[3] or 0 for r in named.groupBy("category", F.year("order_date"), F.month("order_date")).agg(F.sum("sales_amount")).collect()}
    assert {r.category for r in rows} == {c for c, year, _ in sold if year < 2025} and len(rows) == 24 * len({r.category for r in rows})
    known = [r for r in rows if r.order_month.year == 2025]
    assert all(r.actual_sales == sold.get((r.category, 2025, r.order_month.month), 0) for r in known)
    assert all(r.actual_sales is None for r in rows if r.order_month.year == 2026) and all(r.forecast_sales >= 0 for r in rows)
    repeated = sum(abs(sold.get((r.category, 2024, r.order_month.month), 0) - r.actual_sales) for r in known)
    assert sum(abs(r.forecast_sales - r.actual_sales) for r in known) < repeated


def test_likely_buyers_beat_one_guess_for_all(spark):
    source = os.path.join(data_root(), "sf0.01")
    rows = commands.likely_buyers(spark, source).collect()
    sales = commands.clean_sales(spark, source).where("sls_order_dt IS NOT NULL").select("sls_cust_id", "sls_order_dt").distinct().collect()
    last, coming = dt.date(2025, 10, 1), dt.date(2026, 1, 1)
    bought = {i for i, day in sales if last <= day < coming}
    assert {r.customer_id for r in rows if r.quarter_start == last} == {i for i, day in sales if day < last}
    assert {r.customer_id for r in rows if r.quarter_start == coming} == {i for i, day in sales if day < coming}
    tested = [r for r in rows if r.quarter_start == last]
    assert all(r.ordered == (r.customer_id in bought) for r in tested)
    share = sum(r.ordered for r in tested) / len(tested)
    assert sum((r.probability - r.ordered) ** 2 for r in tested) / len(tested) < share * (1 - share)


def test_costs_follow_the_order_date(spark):
    day = dt.date
    sales = spark.createDataFrame(
        [("p", day(2024, 5, 1), 10, 2), ("p", day(2024, 5, 1), 10, 2), ("p", day(2023, 1, 1), 7, 1), ("p", None, 5, 1), ("p", day(2024, 7, 1), None, 9), ("q", day(2024, 1, 1), 3, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int",
    )
    products = spark.createDataFrame([("p", 1, day(2024, 1, 1), 3), ("p", 2, day(2024, 1, 1), 4), ("p", 3, day(2024, 6, 1), 0)], "prd_key string, prd_id bigint, prd_start_dt date, prd_cost int")
    found = {tuple(r) for r in insights.product_profit(sales, products).collect()}
    assert found == {("p", 2024, 20, 20, 16, 4, 0.2), ("p", 2023, 7, 0, 0, 0, None), ("p", None, 5, 0, 0, 0, None), ("q", 2024, 3, 0, 0, 0, None)}
