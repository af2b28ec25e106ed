"""Streams over files that arrive in several batches, with a restart in between."""

import datetime as dt
import os
import shutil

from tests.conftest import data_root
from tiermart import streaming
from tiermart.plans import reports
from tiermart.plans.gold import Star
from tiermart.plans.silver import clean_customers, clean_sales
from tiermart.sources import BRONZE_SCHEMAS, Warehouse, read_feed_tables
from tiermart.streaming.jobs import daily_sales

AS_OF = dt.date(2026, 1, 1)


def split_into_files(df, folder, parts):
    staging = folder + "_staging"
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def arrive(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_clean_sales_stream_survives_restart(spark, scratch):
    raw = read_feed_tables(spark, os.path.join(data_root(), "odd"))["crm_sales_details"]
    files = split_into_files(raw, os.path.join(scratch, "sales"), 4)
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    arrive(files[:2], landing)
    stream = streaming.read_feed_stream(spark, landing, "crm_sales_details")
    streaming.stream_clean_sales(stream, sink, ckpt).awaitTermination()
    arrive(files[2:], landing)
    stream = streaming.read_feed_stream(spark, landing, "crm_sales_details")
    streaming.stream_clean_sales(stream, sink, ckpt).awaitTermination()
    assert same(spark.read.parquet(sink), clean_sales(raw))


def test_daily_sales_count_late_lines(spark, scratch):
    raw = read_feed_tables(spark, os.path.join(data_root(), "odd"))["crm_sales_details"]
    files = split_into_files(raw, os.path.join(scratch, "sales"), 3)
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for batch in (files[:1], files[1:]):
        arrive(batch, landing)
        for q in streaming.stream_daily_sales(streaming.read_feed_stream(spark, landing, "crm_sales_details"), wh, ckpt):
            q.awaitTermination()
    lines = clean_sales(raw)
    from pyspark.sql import functions as F

    expected = lines.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
        F.sum("sls_sales").alias("sales"),
    )
    assert same(daily_sales(wh), expected)


def test_revenue_stream_equals_batch_report(spark, scratch):
    tables = read_feed_tables(spark, os.path.join(data_root(), "odd"))
    star = Star(tables, AS_OF)
    files = split_into_files(tables["crm_sales_details"], os.path.join(scratch, "sales"), 3)
    landing = os.path.join(scratch, "landing")
    arrive(files, landing)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    stream = streaming.read_feed_stream(spark, landing, "crm_sales_details")
    streaming.stream_revenue_by_category(
        stream, star.dim_products, star.dim_customers, wh, os.path.join(scratch, "ckpt")
    ).awaitTermination()
    assert same(wh.read_table("gold", "revenue_by_category"), reports.revenue_by_category(star.fact_sales, star.dim_products))


def test_latest_customers_stream_ignores_late_old_records(spark, scratch):
    raw = read_feed_tables(spark, os.path.join(data_root(), "odd"))["crm_cust_info"]
    # Newest records first, older versions later, so late records must lose.
    newest_first = raw.orderBy(raw["cst_create_date"].desc_nulls_last())
    files = split_into_files(newest_first.coalesce(1), os.path.join(scratch, "c0"), 1)
    files += split_into_files(raw, os.path.join(scratch, "c1"), 3)
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for batch in (files[:2], files[2:]):
        arrive(batch, landing)
        streaming.stream_latest_customers(streaming.read_feed_stream(spark, landing, "crm_cust_info"), wh, ckpt).awaitTermination()
    got = streaming.latest_customers(wh)
    expected = clean_customers(raw)
    assert same(got.select("cst_id", "cst_create_date"), expected.select("cst_id", "cst_create_date"))
    # Ids whose newest date stands in several records may keep any of them.
    assert got.exceptAll(expected).count() < expected.count() / 50


def test_streams_may_start_over_with_a_new_checkpoint(spark, scratch):
    # Made-up versions of one customer.
    def record(year):
        return spark.createDataFrame([(1, "CU1", str(year), None, None, None, dt.date(year, 1, 1))], BRONZE_SCHEMAS["crm_cust_info"])

    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for i, year in enumerate([2023, 2024, 2025, 2022]):
        folder = os.path.join(scratch, f"landing{i // 2}")
        record(year).write.mode("append").parquet(folder)
        stream = streaming.read_feed_stream(spark, folder, "crm_cust_info")
        streaming.stream_latest_customers(stream, wh, os.path.join(scratch, f"ckpt{i // 2}")).awaitTermination()
    assert [r.cst_firstname for r in streaming.latest_customers(wh).collect()] == ["2025"]
