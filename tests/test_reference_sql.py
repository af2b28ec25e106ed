"""Every query with reference SQL returns the same rows as DuckDB on the
small tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from tests.oracle import duckdb_rows, same_rows
from tiermart import commands
from tiermart.plans.reference_sql import available

AS_OF = dt.date(2026, 1, 1)

# Queries whose row order is part of the result.
ORDERED = {
    "key_metrics", "silver_quality_report", "gold_quality_report", "product_hierarchy", "sales_amount_violations",
    "monthly_sales_trend", "rank_products", "customers_by_country", "customers_by_gender", "products_by_category",
    "avg_cost_by_category", "revenue_by_category", "items_by_country", "revenue_by_customer", "sales_by_product_line",
    "top_products", "bottom_products", "least_active_customers", "customer_segments", "order_fulfilment_lead_times", "customer_cohorts",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, name, folder):
    source = os.path.join(data_root(), folder)
    df = getattr(commands, name)(spark, source)
    cols, expected = duckdb_rows(source, name, AS_OF)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert same_rows(got, expected, ordered=name in ORDERED), (name, got[:5], expected[:5])
