"""Feeds as exporters write them, and reports over years without sales."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from tiermart.plans import reports
from tiermart.sources import feeds


def test_doubled_quotes_are_one_quote(spark, scratch):
    path = os.path.join(scratch, "made_up.csv")
    with open(path, "w") as f:
        f.write('id,name\n1,"12"" frame, red"\n')
    assert feeds.read_inferred_csv(spark, path).first()["name"] == '12" frame, red'


@pytest.mark.parametrize("last, split", [("plain", True), ('"12"" frame, red"', True), ('"two\nlines"', False), ('5" x,"a\nb",6" y', False)])
def test_feeds_without_line_breaks_in_fields_are_split(spark, scratch, last, split):
    """Made-up lines; the last one may hold a line break inside quotes."""
    path = os.path.join(scratch, "made_up.csv")
    lines = [f"{i},name {i}{',,' * (last.count(',') > 1)}" for i in range(3000)]
    with open(path, "w") as f:
        f.write("\n".join([f"id,name{',b,c' * (last.count(',') > 1)}", *lines, f"3000,{last}"]) + "\n")
    schema = "id int, name string" + ", b string, c string" * (last.count(",") > 1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for df in (feeds.read_typed_csv(spark, path, StructType.fromDDL(schema)), feeds.read_inferred_csv(spark, path)):
            assert (df.rdd.getNumPartitions() > 1) == split
            assert sorted(r["id"] for r in df.collect()) == list(range(3001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_previous_year_is_the_calendar_year_before(spark):
    rows = [(1, dt.date(2019, 5, 1), 100), (1, dt.date(2021, 5, 1), 70), (1, dt.date(2022, 5, 1), 90)]
    fact = spark.createDataFrame(rows, "product_key bigint, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "Frame")], "product_key bigint, product_name string")
    found = {r["order_year"]: r["py_sales"] for r in reports.yearly_product_performance(fact, products).collect()}
    assert found == {2019: None, 2021: None, 2022: 70}
