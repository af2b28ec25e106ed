"""Physical plans keep the work inside Spark's own operators and spread it."""

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tiermart import commands
from tiermart.plans.gold import Star
from tiermart.sources import read_feed_tables

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_customers", "clean_sales", "fact_sales", "revenue_by_category", "customer_report", "silver_quality_report",
     "gold_quality_report", "top_products_per_category", "sales_with_version_at_order_date", "customer_versions"],
)
def test_no_python_in_plans(spark, name):
    df = getattr(commands, name)(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert not any(op in text for op in PYTHON_OPERATORS), text


def test_dimension_numbering_has_no_single_partition_window(spark):
    star = Star(read_feed_tables(spark, os.path.join(data_root(), "sf0.001")), dt.date(2026, 1, 1))
    for dim in (star.dim_customers, star.dim_products):
        text = plan_text(dim)
        assert "SinglePartition" not in text and "Window" not in text, text


def test_latest_record_is_limited_before_the_shuffle(spark):
    text = plan_text(commands.clean_customers(spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns(spark):
    df = commands.revenue_by_category(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    sales_scan = [line for line in text.splitlines() if "crm_sales_details" in line]
    assert sales_scan and all("sls_due_dt" not in line for line in sales_scan), sales_scan
