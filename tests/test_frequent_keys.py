"""Keys that many order lines share don't gather those lines in one task."""

import datetime as dt
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import functions as F

from tiermart.operators import count_distinct_by, deal_out, find_orphans, joins, resolve_keys, star_join
from tiermart.plans import incremental
from tiermart.plans.reports import customer_cohorts, customer_report, customer_segments, least_active_customers, monthly_sales_trend, product_report


@contextmanager
def settings(spark, **values):
    names = {k: f"spark.sql.{k.replace('__', '.')}" for k in values}
    before = {k: spark.conf.get(n, None) for k, n in names.items()}
    for k, n in names.items():
        spark.conf.set(n, values[k])
    try:
        yield
    finally:
        for k, n in names.items():
            spark.conf.unset(n) if before[k] is None else spark.conf.set(n, before[k])


def test_lines_of_a_frequent_key_are_joined_in_several_tasks(spark):
    codes = ["often"] * 300 + [None] * 200 + [f"X{i}" for i in range(300)] + ["lost"] * 20
    fact = spark.createDataFrame([(f"o{i}", c) for i, c in enumerate(codes)], "ord string, code string")
    dim = spark.createDataFrame([("often", 1), ("often", 2), (None, 3)] + [(f"X{i}", i + 10) for i in range(300)], "nk string, sk bigint")
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive__coalescePartitions__enabled="false"):
        plain = resolve_keys(fact, [(dim, "nk", "sk", "code")])
        spread = resolve_keys(fact, [(dim, "nk", "sk", "code")], spread_by="ord")
        assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        assert spread.columns == plain.columns
        tasks = spread.where("code = 'often'").groupBy(F.spark_partition_id()).count().count()
        assert tasks > 1
        keyed = spread.select("ord", "sk")
        names = dim.select("sk", F.col("nk").alias("name"))
        named = star_join(keyed, names, "sk", ["name"], spread_by="ord")
        assert sorted(map(tuple, named.collect()), key=str) == sorted(map(tuple, star_join(keyed, names, "sk", ["name"]).collect()), key=str)


def test_customer_reports_reduce_lines_before_the_join(spark, capsys):
    day = dt.date(2024, 1, 5)
    sales = spark.createDataFrame([(1, day, 10)] * 50 + [(2, day, 5), (None, day, 5), (9, day, 5)], "sls_cust_id bigint, sls_order_dt date, sls_sales bigint")
    customers = spark.createDataFrame([(1,), (1,), (2,), (None,)], "cst_id bigint")
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        for report in (customer_segments(sales, customers), customer_cohorts(sales, customers)):
            report.explain()
            assert "Aggregate" in capsys.readouterr().out.split("LeftSemi", 1)[1]
        assert [tuple(r) for r in customer_segments(sales, customers).collect()] == [("New", 2)]
        assert [r.customers for r in customer_cohorts(sales, customers).collect()] == [2]


def test_orphans_are_found_without_shuffling_the_fact(spark, capsys):
    fact = spark.createDataFrame([(i % 2000, i) for i in range(4000)] + [(5000, 1), (5000, 2), (None, 3)], "p bigint, line bigint")
    known = spark.createDataFrame([(i,) for i in range(2000)], "p bigint")
    with settings(spark, autoBroadcastJoinThreshold="10000"):
        orphans = find_orphans(fact, [(known, "p")])
        orphans.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(map(tuple, orphans.collect()), key=str) == [(5000, 1), (5000, 2), (None, 3)]


def test_distinct_counts_spread_a_large_group(spark):
    rows = [("often", f"o{i % 400}", i % 300, i) for i in range(1200)] + [("rare", "o1", None, None), (None, None, 7, 5), (None, "o2", 7, 5)]
    df = spark.createDataFrame(rows, "g string, o string, c int, v int")
    found = count_distinct_by(df, "g", {"orders": "o", "buyers": "c"}, {"total": (F.sum, "v"), "least": (F.min, "v")})
    plain = df.groupBy("g").agg(F.count_distinct("o").alias("orders"), F.count_distinct("c").alias("buyers"), F.sum("v").alias("total"), F.min("v").alias("least"))
    assert found.dtypes == plain.dtypes
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_parts_dealt_out_are_not_merged(spark):
    day = dt.date(2024, 1, 5)
    sales = spark.createDataFrame([(i, day) for i in range(500)], "sls_cust_id bigint, sls_order_dt date")
    dealt = deal_out(sales, "sls_cust_id", times=2).distinct()
    assert dealt.select(F.spark_partition_id()).distinct().count() == 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_reports_never_group_whole_orders_in_merged_parts(spark, capsys):
    fact = spark.createDataFrame([], "order_number string, product_key bigint, customer_key bigint, order_date date, sales_amount int, quantity int")
    products = spark.createDataFrame([], "product_key bigint, product_number string, product_name string, category string, subcategory string, cost int")
    customers = spark.createDataFrame([], "customer_key bigint, customer_number string, first_name string, last_name string, birthdate date")
    reports = {
        "product_report": product_report(fact, products),
        "customer_report": customer_report(fact, customers, dt.date(2026, 1, 1)),
        "monthly_sales_trend": monthly_sales_trend(fact),
        "least_active_customers": least_active_customers(fact, customers),
    }
    for name, report in reports.items():
        report.explain(extended=True)
        assert "RepartitionByExpression" in capsys.readouterr().out.split("== Optimized", 1)[0], name


def test_facts_are_dealt_out_for_a_large_dimension(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 100)
    fact = spark.createDataFrame([(f"o{i}", i % 250 if i % 7 else None) for i in range(1000)], "ord string, id bigint")
    dim = spark.createDataFrame([(i, i + 1000) for i in range(200)] + [(5, 1)], "nk bigint, sk bigint")
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        dealt = resolve_keys(fact, [(dim, "nk", "sk", "id")], spread_by="ord")
        plain = resolve_keys(fact, [(dim, "nk", "sk", "id")])
        assert sorted(map(tuple, dealt.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        assert dealt.groupBy(F.spark_partition_id()).count().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sales(spark):
    columns = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    day = dt.date(2024, 1, 5)
    return spark.createDataFrame([(f"o{i}", "P", 1, day, day, day, 5, 1, 5) for i in range(300)], columns)


def test_lines_of_a_large_customer_are_keyed_in_several_tasks(spark):
    stored = SimpleNamespace(read_table=lambda *_: spark.createDataFrame([(7, 1)], "customer_key bigint, customer_id bigint"))
    lines = _sales(spark).select(F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"), F.lit("full").alias("part"))
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive__coalescePartitions__enabled="false"):
        keyed = incremental._with_customers(stored, lines)
        assert keyed.where("customer_key = 7 AND part = 'full'").count() == 300
        assert keyed.groupBy(F.spark_partition_id()).count().count() > 1
