"""Runnable reports and checks: one function per job, each taking
``(spark, source_dir)``.

``source_dir`` holds the six raw feed tables as Parquet
(``<source_dir>/crm_cust_info.parquet`` and so on). Each function builds the
silver tables and the star schema of one run from those tables and returns
the job's result as a lazy DataFrame. The run date comes from the session
setting ``spark.tiermart.as_of`` (ISO date), 2026-01-01 when unset, so reruns are
reproducible.

Use them from Python or from the command line::

    python -m tiermart revenue_by_category /data/raw --show 20
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tiermart import streaming
from tiermart.plans import duplicates, insights, jobs
from tiermart.plans import quality as qa
from tiermart.plans import reports as rp
from tiermart.plans import silver as sv
from tiermart.plans import versions as vs
from tiermart.plans.gold import Star
from tiermart.sources import Warehouse, read_feed_table, read_feed_tables
from tiermart.sources.warehouse import shared_scratch
from tiermart.streaming import jobs as stream_jobs

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def run_date(spark: SparkSession) -> dt.date:
    """The run's as-of date: session setting ``spark.tiermart.as_of`` or :data:`DEFAULT_AS_OF`."""
    value = spark.conf.get("spark.tiermart.as_of", None)
    return dt.date.fromisoformat(value) if value else DEFAULT_AS_OF


def star(spark: SparkSession, source_dir: str) -> Star:
    """Silver and gold of one run over the raw tables in ``source_dir``."""
    return Star(read_feed_tables(spark, source_dir), run_date(spark))


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_feed_table(spark, source_dir, name)


# ---- silver ---------------------------------------------------------------


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.clean_customers(_raw(spark, source_dir, "crm_cust_info"))


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.clean_products(_raw(spark, source_dir, "crm_prd_info"))


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.clean_sales(_raw(spark, source_dir, "crm_sales_details"))


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.clean_demographics(_raw(spark, source_dir, "erp_cust_az12"), run_date(spark))


def clean_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.clean_locations(_raw(spark, source_dir, "erp_loc_a101"))


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.clean_categories(_raw(spark, source_dir, "erp_px_cat_g1v2"))


# ---- gold -----------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).fact_sales


# ---- reports --------------------------------------------------------------


def distinct_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.distinct_categories(star(spark, source_dir).products)


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.distinct_countries(star(spark, source_dir).customers)


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.product_hierarchy(star(spark, source_dir).products)


def product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.product_counts(star(spark, source_dir).products)


def customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.customer_age_range(star(spark, source_dir).customers, run_date(spark))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.customers_by_country(star(spark, source_dir).customers)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.customers_by_gender(star(spark, source_dir).customers)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.products_by_category(star(spark, source_dir).products)


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.avg_cost_by_category(star(spark, source_dir).products)


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.order_date_range(star(spark, source_dir).fact_sales)


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.order_counts(star(spark, source_dir).fact_sales)


def approx_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.approx_order_counts(star(spark, source_dir).fact_sales)


def ordering_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.ordering_customer_count(star(spark, source_dir).fact_sales)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.key_metrics(s.fact_sales, s.dim_products, s.dim_customers)


def sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.sales_amount_quantiles(star(spark, source_dir).fact_sales)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.monthly_sales_trend(star(spark, source_dir).fact_sales)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.revenue_by_category(s.fact_sales, s.dim_products)


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.category_revenue_share(s.fact_sales, s.dim_products)


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.items_by_country(s.fact_sales, s.dim_customers)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.revenue_by_customer(s.fact_sales, s.dim_customers)


def least_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.least_active_customers(s.fact_sales, s.dim_customers)


def rank_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.rank_products(s.fact_sales, s.dim_products)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.top_products(s.fact_sales, s.dim_products)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.bottom_products(s.fact_sales, s.dim_products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.top_products_per_category(s.fact_sales, s.dim_products)


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.sales_by_product_line(s.fact_sales, s.dim_products)


def revenue_by_country_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.revenue_by_country_and_category(s.fact_sales, s.dim_products, s.dim_customers)


def approx_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.approx_customers_by_country(s.fact_sales, s.dim_customers)


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.customer_report(s.fact_sales, s.dim_customers, run_date(spark))


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return rp.product_report(s.fact_sales, s.dim_products)


# ---- history and coverage -------------------------------------------------


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return vs.customer_versions(_raw(spark, source_dir, "crm_cust_info"))


def sales_with_version_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir).silver
    return vs.sales_with_version_at_order_date(s["crm_sales_details"], s["crm_prd_info"])


def customer_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir).silver
    return qa.customer_source_coverage(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def unmatched_erp_records(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir).silver
    return qa.unmatched_erp_records(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


# ---- quality --------------------------------------------------------------


def silver_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir).silver
    return qa.silver_key_violations(s["crm_cust_info"], s["crm_prd_info"])


def not_null_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir).silver
    return qa.not_null_key_violations(s["crm_cust_info"], s["crm_prd_info"])


def untrimmed_text_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir).silver
    return qa.untrimmed_text_violations(s["crm_cust_info"], s["crm_prd_info"], s["erp_px_cat_g1v2"])


def product_cost_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.product_cost_violations(star(spark, source_dir).silver["crm_prd_info"])


def product_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.product_date_order_violations(star(spark, source_dir).silver["crm_prd_info"])


def sales_date_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.sales_date_order_violations(star(spark, source_dir).silver["crm_sales_details"])


def bronze_sales_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.bronze_sales_date_violations(_raw(spark, source_dir, "crm_sales_details"))


def sales_amount_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.sales_amount_violations(star(spark, source_dir).silver["crm_sales_details"])


def birthdate_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.birthdate_range_violations(star(spark, source_dir).silver["erp_cust_az12"], run_date(spark))


def value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.value_domains(star(spark, source_dir).silver)


def gold_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return qa.gold_key_duplicates(s.dim_customers, s.dim_products)


def erp_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return qa.erp_duplicate_ids(s.dim_customers, s.dim_products)


def fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return qa.fact_orphans(s.fact_sales, s.dim_products, s.dim_customers)


def fact_relationship_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return qa.fact_relationship_violations(s.fact_sales, s.dim_products, s.dim_customers)


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.silver_quality_report(star(spark, source_dir).silver, run_date(spark))


def gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return qa.gold_quality_report(s.fact_sales, s.dim_products, s.dim_customers)


def silver_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.silver_gate(star(spark, source_dir).silver, run_date(spark))


def gold_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return qa.gold_gate(s.fact_sales, s.dim_products, s.dim_customers)


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and revenue of raw feed, silver and gold, and what makes them differ."""
    s = star(spark, source_dir)
    return qa.reconcile_revenue(s.bronze["crm_sales_details"], s.silver["crm_sales_details"], s.fact_sales)


def silver_type_misfits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver values per column that are too long or too large for the declared type."""
    return qa.type_misfits(star(spark, source_dir).silver)


# ---- load jobs over the raw tables ------------------------------------------


def _loaded(spark: SparkSession, source_dir: str, through: str) -> jobs.Run:
    """A run in a new warehouse under the shared scratch folder, loaded up to ``through``.

    Bronze holds the raw tables of ``source_dir`` as they are.
    """
    wh = Warehouse(spark, shared_scratch(spark, "warehouse"))
    run = jobs.Run(wh, run_date(spark))
    jobs.load_bronze_frames(run, read_feed_tables(spark, source_dir))
    if through in ("silver", "gold"):
        jobs.load_silver(run)
    if through == "gold":
        jobs.load_gold(run, materialize=True)
    return run


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from bronze; one row per table with rows written."""
    run = _loaded(spark, source_dir, "bronze")
    return jobs.load_silver(run)


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both dimensions, then the fact; one row per gold table with its row count."""
    run = _loaded(spark, source_dir, "silver")
    return jobs.load_gold(run, materialize=True)


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layer, name, kind and row count of the fifteen warehouse objects."""
    return jobs.profile_tables(_loaded(spark, source_dir, "gold").warehouse)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, type and NULL count of every column of the warehouse objects."""
    return jobs.profile_columns(_loaded(spark, source_dir, "gold").warehouse)


# ---- streaming --------------------------------------------------------------


def _stream_source(source_dir: str, name: str) -> str:
    # A glob, so that a table stored as a single file can be streamed too.
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def stream_clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines through cleaning into a silver folder; return that folder's rows."""
    root = shared_scratch(spark, "stream")
    raw = streaming.read_feed_stream(spark, _stream_source(source_dir, "crm_sales_details"), "crm_sales_details")
    streaming.stream_clean_sales(raw, f"{root}/silver/crm_sales_details", f"{root}/_checkpoints/clean_sales").awaitTermination()
    return spark.read.parquet(f"{root}/silver/crm_sales_details")


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines into daily totals; return the final daily table."""
    root = shared_scratch(spark, "stream")
    wh = Warehouse(spark, root)
    raw = streaming.read_feed_stream(spark, _stream_source(source_dir, "crm_sales_details"), "crm_sales_details")
    for q in streaming.stream_daily_sales(raw, wh, f"{root}/_checkpoints"):
        q.awaitTermination()
    return stream_jobs.daily_sales(wh)


def stream_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines into revenue per category against static dimensions."""
    s = star(spark, source_dir)
    root = shared_scratch(spark, "stream")
    wh = Warehouse(spark, root)
    raw = streaming.read_feed_stream(spark, _stream_source(source_dir, "crm_sales_details"), "crm_sales_details")
    streaming.stream_revenue_by_category(
        raw, s.dim_products, s.dim_customers, wh, f"{root}/_checkpoints/revenue"
    ).awaitTermination()
    return wh.read_table("gold", "revenue_by_category")


def stream_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream customer records into an upserted silver customer table."""
    root = shared_scratch(spark, "stream")
    wh = Warehouse(spark, root)
    raw = streaming.read_feed_stream(spark, _stream_source(source_dir, "crm_cust_info"), "crm_cust_info")
    streaming.stream_latest_customers(raw, wh, f"{root}/_checkpoints/customers").awaitTermination()
    return streaming.latest_customers(wh)


# ---- performance and segments ---------------------------------------------


def yearly_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per product name against its average year and the previous year."""
    s = star(spark, source_dir)
    return rp.yearly_product_performance(s.fact_sales, s.dim_products)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasing customers per spend-and-lifespan segment."""
    silver = star(spark, source_dir).silver
    return rp.customer_segments(silver["crm_sales_details"], silver["crm_cust_info"])


def order_fulfilment_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-ship and order-to-due days per order month."""
    return rp.order_fulfilment_lead_times(star(spark, source_dir).fact_sales)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per first-order month and how many order again in each later month."""
    silver = star(spark, source_dir).silver
    return rp.customer_cohorts(silver["crm_sales_details"], silver["crm_cust_info"])


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product version's cost beside the previous version's cost."""
    return vs.product_cost_history(star(spark, source_dir).bronze["crm_prd_info"])


# ---- purchasing, pricing and campaigns --------------------------------------


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return insights.bought_together(_raw(spark, source_dir, "crm_sales_details"))


def product_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross profit and margin per product and year, at the cost valid on the order date."""
    return insights.product_profit(clean_sales(spark, source_dir), clean_products(spark, source_dir))


def forecast_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per category, forecast for the year before the run date as a test, and for the year to come."""
    s = star(spark, source_dir)
    return insights.forecast_category_sales(s.fact_sales, s.dim_products, first_year=s.as_of.year - 1)


def likely_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance to order in the quarter of the run date, and in the one before as a test."""
    return insights.likely_buyers(clean_sales(spark, source_dir), coming=run_date(spark))


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered under several customer ids, in spite of different spellings."""
    return duplicates.duplicate_customers(_raw(spark, source_dir, "crm_cust_info"), clean_demographics(spark, source_dir))
