"""Operators on hand-built rows: dedup, history, dense keys, joins and checks."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tiermart.operators import (
    assign_surrogate_key,
    check_amount,
    check_primary_key,
    check_relationship,
    check_trimmed,
    derive_validity,
    find_orphans,
    latest_per_key,
    resolve_keys,
)
from tiermart.plans import silver as sv
from tiermart.plans.reports import order_fulfilment_lead_times
from tiermart.plans.versions import product_cost_history

D = dt.date


def test_latest_per_key_null_date_loses(spark):
    df = spark.createDataFrame(
        [(1, D(2025, 1, 1), "a"), (1, D(2025, 2, 1), "b"), (1, None, "c"), (None, D(2030, 1, 1), "d")],
        "id bigint, d date, v string",
    )
    out = latest_per_key(df.where("id is not null"), ["id"], ["d"]).collect()
    assert [(r.id, r.v) for r in out] == [(1, "b")]


def test_latest_per_key_ignores_input_order(spark):
    rows = [(1, D(2025, 1, 1), x) for x in "zyx"] + [(2, None, "q"), (2, None, "p")]
    a = latest_per_key(spark.createDataFrame(rows, "id bigint, d date, v string"), ["id"], ["d"])
    b = latest_per_key(spark.createDataFrame(rows[::-1], "id bigint, d date, v string").repartition(3), ["id"], ["d"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(r.v for r in a.collect()) == ["p", "x"]


def test_derive_validity(spark):
    df = spark.createDataFrame(
        [(1, "K", D(2023, 3, 1)), (2, "K", D(2024, 3, 1)), (3, "L", D(2024, 1, 1)), (4, "L", D(2024, 1, 1))],
        "id int, k string, s date",
    )
    out = {r.id: r.e for r in derive_validity(df, ["k"], "s", "e", ["id"]).collect()}
    assert out == {1: D(2024, 2, 29), 2: None, 3: D(2023, 12, 31), 4: None}


def test_surrogate_keys_are_dense_and_ordered_under_skew(spark):
    # One key holds most rows, many of them exact copies.
    rows = [(7, "same")] * 300 + [(7, f"v{i}") for i in range(50)] + [(i, f"w{i}") for i in range(100)]
    rows += [(None, "n")] * 3
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(5)
    keyed = assign_surrogate_key(df, ["k"], "sk", partitions=7)
    got = keyed.orderBy("sk").collect()
    assert [r.sk for r in got] == list(range(1, len(rows) + 1))
    expected = df.withColumn(
        "sk", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()))
    )
    assert sorted(map(tuple, keyed.select("sk", "k", "v").collect())) == sorted(
        map(tuple, expected.select("sk", "k", "v").collect())
    )


def test_resolve_keys_keeps_unmatched_and_multiplies(spark):
    fact = spark.createDataFrame([("X1",), ("X2",)], "code string")
    dim = spark.createDataFrame([("X1", 1), ("X1", 2)], "nk string, sk bigint")
    out = sorted((r.code, r.sk) for r in resolve_keys(fact, [(dim, "nk", "sk", "code")]).collect())
    assert out == [("X1", 1), ("X1", 2), ("X2", None)]


def test_find_orphans_reports_each_row_once(spark):
    fact = spark.createDataFrame([(1, 1), (None, 1), (9, 9), (9, 9), (1, 2)], "p bigint, c bigint")
    prods = spark.createDataFrame([(1,), (1,)], "p bigint")
    custs = spark.createDataFrame([(1,), (2,)], "c bigint")
    out = sorted(map(tuple, find_orphans(fact, [(prods, "p"), (custs, "c")]).collect()), key=str)
    assert out == sorted([(None, 1), (9, 9), (9, 9)], key=str)
    rel = check_relationship(fact, "p", prods, "p").collect()
    assert sorted(r.p for r in rel) == [9, 9]


def test_checks(spark):
    df = spark.createDataFrame([(1, " a"), (1, "b "), (None, "c"), (2, "d ")], "id bigint, t string")
    keys = sorted(((r.id, r.row_count) for r in check_primary_key(df, "id").collect()), key=str)
    assert keys == sorted([(1, 2), (None, 1)], key=str)
    assert sorted(r.t for r in check_trimmed(df, ["t"]).collect()) == [" a", "b "]
    amounts = spark.createDataFrame([(100, 2, 50), (90, 2, 45), (None, 1, 1), (10, 3, 3), (10, 3, 3)], "a bigint, q int, p bigint")
    assert [tuple(r) for r in check_amount(amounts, "a", "q", "p").collect()] == [(None, 1, 1), (10, 3, 3)]


def test_clean_products_splits_keys_and_rebuilds_history(spark):
    raw = spark.createDataFrame(
        [
            (1, "AA-BB-X1", "n", None, "m ", dt.datetime(2023, 3, 1), dt.datetime(2020, 1, 1)),
            (2, "AA-BB-X1", "n", 5, None, dt.datetime(2024, 3, 1, 10, 30), None),
            (3, "CC-DD-X1", "n", -4, "t", dt.datetime(2024, 3, 1), None),
            (4, "AA-B", "n", 1, "", dt.datetime(2024, 3, 1), None),
        ],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    out = {r.prd_id: r for r in sv.clean_products(raw).collect()}
    assert (out[1].cat_id, out[1].prd_key, out[1].prd_cost, out[1].prd_line) == ("AA_BB", "X1", 0, "Mountain")
    assert out[1].prd_end_dt == D(2024, 2, 29) and out[2].prd_end_dt is None
    assert out[2].prd_start_dt == D(2024, 3, 1)
    assert (out[3].prd_cost, out[3].prd_line, out[3].prd_end_dt) == (-4, "Touring", None)
    assert (out[4].cat_id, out[4].prd_key, out[4].prd_line) == ("AA_B", "", "n/a")


def test_table_cleansing_operators(spark):
    from tiermart.operators import conform_columns, current_versions, drop_null_keys, split_composite_key, trim_columns

    df = spark.createDataFrame([(1, " a ", "AA-BB-CC-123", None), (None, "b", "AA-B", D(2020, 1, 1))], "id bigint, t string, k string, e date")
    assert drop_null_keys(df, ["id"]).count() == 1
    assert [r.t for r in trim_columns(df, ["t"]).collect()] == ["a", "b"]
    split = {r.id: (r.cat, r.code) for r in split_composite_key(df, "k", "cat", "code").collect()}
    assert split == {1: ("AA_BB", "CC-123"), None: ("AA_B", "")}
    assert current_versions(df, "e").count() == 1
    assert conform_columns(df, {"k": "key", "id": "ident"}).columns == ["key", "ident"]


def test_reports_mean_switch(spark):
    from tiermart.plans import reports

    fact = spark.createDataFrame([(1,), (2,), (None,)], "price bigint").withColumnRenamed("price", "price")
    assert reports.avg_price(fact).first()[0] == 1
    assert reports.avg_price(fact, integer_math=False).first()[0] == 1.5


def test_gate_names_every_failed_check_or_only_the_first(spark):
    import pytest

    from tiermart.plans.quality import QualityGateError, enforce

    report = spark.createDataFrame([("a", 0), ("b", 2), ("c", 5)], "check_name string, violations bigint")
    with pytest.raises(QualityGateError) as err:
        enforce(report, "silver")
    assert err.value.failures == {"b": 2, "c": 5} and "b: 2" in str(err.value) and "c: 5" in str(err.value)
    with pytest.raises(QualityGateError) as err:
        enforce(report, "silver", fail_fast=True)
    assert err.value.failures == {"b": 2}
    empty = spark.createDataFrame([("a", 0)], "check_name string, violations bigint")
    assert enforce(empty, "gold").count() == 1


def test_reload_table_casts_to_declared_types(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from tiermart.sources import Warehouse

    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([("x", 1)], "name string, id int")
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    assert wh.reload_table(df, "bronze", "t", schema, "r1") == 1
    assert wh.read_table("bronze", "t").schema == schema


def test_validity_equals_lead_over_all_versions(spark):
    rows = [(i, "HOT", D(2020, 1, 1 + i % 28)) for i in range(200)] + [(1000 + i, f"k{i % 7}", D(2021, 1 + i % 12, 1)) for i in range(60)]
    rows += [(2000, None, D(2022, 1, 1)), (2001, None, D(2023, 1, 1)), (2002, "solo", None)]
    df = spark.createDataFrame(rows, "id int, k string, s date").repartition(4)
    versions = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), "id")
    expected = df.withColumn("e", F.date_sub(F.lead("s").over(versions), 1))
    found = derive_validity(df, ["k"], "s", "e", ["id"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_block_of_copies_spreads_over_range_partitions(spark):
    rows = [(1, "same")] * 3000 + [(i, f"v{i}") for i in range(2, 200)]
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(3)
    keyed = assign_surrogate_key(df, ["k"], "sk", partitions=8)
    assert sorted(r.sk for r in keyed.collect()) == list(range(1, len(rows) + 1))
    folder = keyed.inputFiles()[0].rsplit("/", 1)[0]
    stored = spark.read.parquet(folder)
    assert stored.where("v = 'same'").select("_part").distinct().count() > 1


def test_cost_change_is_unknown_next_to_an_unknown_cost(spark):
    rows = [(1, 500, D(2020, 1, 1)), (2, None, D(2021, 1, 1)), (3, 500, D(2022, 1, 1)), (4, 650, D(2023, 1, 1))]
    raw = spark.createDataFrame(
        [(i, "AC-HE-X1", "helmet", cost, "M", start) for i, cost, start in rows],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date",
    )
    out = {r.prd_id: (r.prd_cost, r.previous_cost, r.cost_change) for r in product_cost_history(raw).collect()}
    assert out == {1: (500, None, None), 2: (None, 500, None), 3: (500, None, None), 4: (650, 500, 150)}


def test_due_dates_in_the_far_future_do_not_count(spark):
    o = D(2024, 5, 1)
    rows = [(o, D(2024, 5, 4), D(2024, 5, 11)), (o, D(2024, 5, 15), D(2024, 5, 14)), (o, D(2024, 5, 2), D(2061, 5, 1)), (o, None, None)]
    fact = spark.createDataFrame(rows, "order_date date, shipping_date date, due_date date")
    assert [tuple(r) for r in order_fulfilment_lead_times(fact).collect()] == [(o, 4, 6.0, 14, 11.5, 1, 1)]
