"""Load jobs end to end over CSV feeds the tests write themselves."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tiermart.plans import incremental, jobs
from tiermart.plans.gold import Star
from tiermart.plans.quality import QualityGateError
from tiermart.plans.silver import clean_customers
from tiermart.sources import BRONZE_SCHEMAS, FEED_NAMES, Warehouse, read_feed_tables
from tiermart.sources.warehouse import new_run_id

AS_OF = dt.date(2026, 1, 1)


def write_feeds(spark, tables, root):
    for name, df in tables.items():
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(jobs.csv_feed_path(root, name))
        )
    return root


def rows_without_stamp(df):
    return sorted(map(tuple, df.drop("dwh_create_date").collect()), key=str)


@pytest.fixture(scope="module")
def clean_feeds(spark, tmp_path_factory):
    tables = read_feed_tables(spark, os.path.join(data_root(), "sf0.001"))
    return write_feeds(spark, tables, str(tmp_path_factory.mktemp("feeds")))


def test_bronze_keeps_values_unchanged(spark, clean_feeds, scratch):
    run = jobs.Run(Warehouse(spark, scratch), AS_OF)
    loaded = {r.table_name: r.rows_loaded for r in jobs.load_bronze(run, clean_feeds).collect()}
    given = read_feed_tables(spark, os.path.join(data_root(), "sf0.001"))
    for name in FEED_NAMES:
        stored = run.warehouse.read_table("bronze", name)
        assert loaded[name] == given[name].count()
        assert stored.schema == given[name].schema
        assert stored.exceptAll(given[name]).count() == 0 and given[name].exceptAll(stored).count() == 0


def test_refresh_twice_gives_same_warehouse(spark, clean_feeds, scratch):
    wh = Warehouse(spark, scratch)
    first = jobs.Run(wh, AS_OF)
    report = jobs.refresh(first, clean_feeds)
    assert report.count() == 13 and report.where("violations > 0").count() == 0
    snapshot = {(lay, n): rows_without_stamp(wh.read_table(lay, n)) for lay, n, _ in wh.objects()}
    assert len(snapshot) == 15
    second = jobs.Run(wh, AS_OF)
    jobs.refresh(second, clean_feeds)
    for (lay, n), rows in snapshot.items():
        assert rows_without_stamp(wh.read_table(lay, n)) == rows, (lay, n)
    audit = jobs.load_audit(second).collect()
    assert len(audit) == 12 and {r.status for r in audit} == {"success"}
    assert {r.run_id for r in audit} == {second.run_id} != {first.run_id}
    stamps = wh.read_table("silver", "crm_sales_details").select("dwh_create_date").distinct().count()
    assert stamps == 1


def test_unparsable_field_fails_and_is_audited(spark, scratch):
    # Made-up feed rows: the second customer id is not a number.
    feeds = os.path.join(scratch, "feeds")
    tables = read_feed_tables(spark, os.path.join(data_root(), "sf0.001"))
    bad = spark.createDataFrame([("1", "CU1"), ("x7", "CU2")], "cst_id string, cst_key string").select(
        "cst_id", "cst_key", *[F.lit(None).cast("string").alias(c) for c in ("a", "b", "c", "d", "e")]
    )
    tables["crm_cust_info"] = bad
    write_feeds(spark, tables, feeds)
    run = jobs.Run(Warehouse(spark, os.path.join(scratch, "wh")), AS_OF)
    with pytest.raises(Exception):
        jobs.load_bronze(run, feeds)
    audit = {r.table_name: r for r in jobs.load_audit(run).collect()}
    assert audit["crm_cust_info"].status == "failed" and audit["crm_cust_info"].error
    assert audit["crm_cust_info"].rows_written is None
    assert run.warehouse.current_path("bronze", "crm_cust_info") is None


def test_failed_silver_gate_keeps_previous_gold(spark, clean_feeds, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.refresh(jobs.Run(wh, AS_OF), clean_feeds)
    gold_before = {n: rows_without_stamp(wh.read_table("gold", n)) for n in jobs.GOLD_TABLES}
    odd = read_feed_tables(spark, os.path.join(data_root(), "odd"))
    dirty = write_feeds(spark, odd, os.path.join(scratch, "dirty"))
    with pytest.raises(QualityGateError) as err:
        jobs.refresh(jobs.Run(wh, AS_OF), dirty)
    assert err.value.layer == "silver"
    assert "crm_sales_details: sales != quantity * price" in err.value.failures
    assert "crm_sales_details: sales != quantity * price" in str(err.value)
    for n in jobs.GOLD_TABLES:
        assert rows_without_stamp(wh.read_table("gold", n)) == gold_before[n]


@pytest.mark.parametrize("last", jobs.GOLD_TABLES)
def test_stopped_gold_load_keeps_the_previous_star(spark, clean_feeds, scratch, monkeypatch, last):
    wh = Warehouse(spark, scratch)
    run = jobs.Run(wh, AS_OF)
    jobs.load_bronze(run, clean_feeds)
    jobs.load_silver(run)
    jobs.load_gold(run)
    before = {n: rows_without_stamp(df) for n, df in jobs.gold_tables(wh).items()}
    customers = wh.read_table("bronze", "crm_cust_info")
    wh.replace_table(customers.where("cst_id % 2 = 0"), "bronze", "crm_cust_info", new_run_id())
    jobs.load_silver(jobs.Run(wh, AS_OF))
    stage = wh.stage_table

    def stop_after(df, layer, name, set_id):
        out = stage(df, layer, name, set_id)
        if name == last:
            raise RuntimeError("stopped")
        return out

    monkeypatch.setattr(wh, "stage_table", stop_after)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.load_gold(run)
    for reader in (wh, Warehouse(spark, scratch)):
        assert {n: rows_without_stamp(df) for n, df in jobs.gold_tables(reader).items()} == before
    monkeypatch.undo()
    jobs.load_gold(run)
    assert wh.read_table("gold", "dim_customers").count() < len(before["dim_customers"])


def test_gold_as_views(spark, clean_feeds, scratch):
    run = jobs.Run(Warehouse(spark, scratch), AS_OF)
    jobs.load_bronze(run, clean_feeds)
    jobs.load_silver(run)
    counts = {r.table_name: r.row_count for r in jobs.load_gold(run, materialize=False).collect()}
    kinds = {(lay, n): k for lay, n, k in run.warehouse.objects()}
    assert kinds[("gold", "fact_sales")] == "view" and kinds[("silver", "crm_cust_info")] == "table"
    assert counts["fact_sales"] == spark.table("gold.fact_sales").count()
    assert counts["dim_customers"] == spark.table("gold.dim_customers").agg(F.max("customer_key")).first()[0]


def test_names_follow_every_load_in_any_session(spark, scratch):
    tables = read_feed_tables(spark, os.path.join(data_root(), "odd"))
    wh = Warehouse(spark, scratch, named=True)
    for share in (3, 1):
        run = jobs.Run(wh, AS_OF)
        jobs.load_bronze_frames(run, {n: df.where(F.xxhash64(*df.columns) % share == 0) for n, df in tables.items()})
        jobs.load_silver(run)
        if share == 3:
            jobs.load_gold(run, materialize=False)
    other, whole = spark.newSession(), Star(tables, AS_OF)
    for name in FEED_NAMES:
        assert other.table(f"bronze.{name}").count() == tables[name].count()
        assert other.table(f"silver.{name}").count() == whole.silver[name].count()
    for name in jobs.GOLD_TABLES:
        expected = getattr(whole, name)
        found = spark.createDataFrame(other.table(f"gold.{name}").select(expected.columns).toArrow())
        assert found.count() == expected.count() and found.exceptAll(expected.select(found.columns)).count() == 0


@pytest.fixture
def loaded_before_2024(spark, scratch):
    """A run over the customers and order lines from before 2024, and the rest of both."""
    tables = dict(read_feed_tables(spark, os.path.join(data_root(), "odd")))
    early = {"crm_cust_info": F.col("cst_create_date") < F.lit(dt.date(2024, 1, 1)), "crm_sales_details": F.col("sls_order_dt") < 20240101}
    rest = {n: tables[n].where(~F.coalesce(test, F.lit(False))) for n, test in early.items()}
    run = jobs.Run(Warehouse(spark, scratch), AS_OF)
    jobs.load_bronze_frames(run, tables | {n: tables[n].where(test) for n, test in early.items()})
    jobs.load_silver(run)
    return run, rest


def test_upsert_equals_cleaning_all_extracts(spark, loaded_before_2024):
    run, rest = loaded_before_2024
    once = rows_without_stamp(jobs.upsert_customers(run, rest["crm_cust_info"]))
    versions = run.warehouse.versions("silver", "crm_cust_info")
    assert rows_without_stamp(jobs.upsert_customers(run, rest["crm_cust_info"])) == once
    assert run.warehouse.versions("silver", "crm_cust_info") == versions
    expected = clean_customers(read_feed_tables(spark, os.path.join(data_root(), "odd"))["crm_cust_info"])
    ties = {r[0] for r in set(map(tuple, expected.collect())) ^ set(once)}
    assert len(once) == expected.count() and len(ties) < len(once) / 50
    assert sorted((r[0], str(r[-1])) for r in once) == sorted((r.cst_id, str(r.cst_create_date)) for r in expected.collect())


def test_merge_writes_only_the_parts_it_changes(spark, loaded_before_2024):
    run, _ = loaded_before_2024
    wh = run.warehouse
    before = wh.current_parts("silver", "crm_cust_info")
    # A made-up record of a stored customer, and one of a new customer.
    stored = wh.read_table("silver", "crm_cust_info").first()
    made = spark.createDataFrame(
        [(stored.cst_id, "CU1", " New ", "Name", "S", "F", dt.date(2030, 1, 1)), (-5, "CU2", "a", "b", None, None, None)], BRONZE_SCHEMAS["crm_cust_info"]
    )
    merged = {r.cst_id: r for r in jobs.upsert_customers(run, made).collect()}
    assert (merged[stored.cst_id].cst_firstname, merged[-5].cst_gndr) == ("New", "n/a")
    after = wh.current_parts("silver", "crm_cust_info")
    assert 1 <= sum(after[p] != before.get(p) for p in after) <= 2


def fact_by_customer(fact, customers):
    joined = fact.select("customer_key", "sales_amount").join(customers.select("customer_key", "customer_id"), "customer_key", "left")
    return sorted(map(str, joined.groupBy("customer_id").agg(F.count(F.lit(1)), F.sum("sales_amount")).collect()))


def test_deliveries_add_up_to_a_full_load(spark, loaded_before_2024):
    run, rest = loaded_before_2024
    wh = run.warehouse
    incremental.load_star(run)
    keys = {r.customer_key: r.customer_id for r in wh.read_table("gold", "dim_customers").collect()}
    assert incremental.apply_delivery(run, "rest", rest["crm_cust_info"], rest["crm_sales_details"])
    dim, fact = wh.read_table("gold", "dim_customers"), wh.read_table("gold", "fact_sales")
    now = {r.customer_key: r.customer_id for r in dim.collect()}
    assert len(now) == dim.count() and all(now.get(k, i) == i for k, i in keys.items())
    star = Star(read_feed_tables(spark, os.path.join(data_root(), "odd")), AS_OF)
    rows = fact_by_customer(fact, dim)
    assert rows == fact_by_customer(star.fact_sales, star.dim_customers)
    assert not incremental.apply_delivery(run, "rest", rest["crm_cust_info"], rest["crm_sales_details"])
    assert fact_by_customer(wh.read_table("gold", "fact_sales"), wh.read_table("gold", "dim_customers")) == rows


def test_stopped_delivery_is_completed(spark, loaded_before_2024, monkeypatch):
    run, rest = loaded_before_2024
    wh = run.warehouse
    incremental.load_star(run)
    monkeypatch.setattr(incremental, "_with_products", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        incremental.apply_delivery(run, "rest", rest["crm_cust_info"], rest["crm_sales_details"])
    monkeypatch.undo()
    incremental.apply_delivery(run, "rest", rest["crm_cust_info"], rest["crm_sales_details"])
    star = Star(read_feed_tables(spark, os.path.join(data_root(), "odd")), AS_OF)
    assert fact_by_customer(wh.read_table("gold", "fact_sales"), wh.read_table("gold", "dim_customers")) == fact_by_customer(star.fact_sales, star.dim_customers)


def test_delivered_files_keep_line_breaks(spark, scratch):
    # Made-up files with quotes, commas and line breaks inside fields.
    texts = {
        "source_crm/cust_info.csv": 'cst_id,key,f,l,m,g,d\n1,CU1,"a ""b"", c","x\r\ny ",,"",2024-01-02\n',
        "source_erp/LOC_A101.csv": "CID,CNTRY\r\nCU-1, DE \r\n,\r\n",
    }
    for name, text in texts.items():
        path = Path(scratch, "feeds", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    run = jobs.Run(Warehouse(spark, scratch + "/wh"), AS_OF)
    files = {f: t for f, t in jobs.DELIVERED_FILES.items() if f in texts}
    found = sorted(map(tuple, jobs.load_delivered_files(run, scratch + "/feeds", files).collect()))
    assert found == [("crm_cust_info", "source_crm/cust_info.csv", 1, 1, 3 + 8 + 5), ("erp_loc_a101", "source_erp/LOC_A101.csv", 2, 2, 8)]
    assert tuple(run.warehouse.read_table("bronze", "crm_cust_info").first()) == (1, "CU1", 'a "b", c', "x\r\ny ", None, "", dt.date(2024, 1, 2))
    with pytest.raises(FileNotFoundError, match="source_crm/prd_info.csv"):
        jobs.load_delivered_files(run, scratch + "/feeds")


def test_profiles_count_rows_and_nulls(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace_table(spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a int, b string"), "bronze", "t", new_run_id())
    assert [tuple(r) for r in jobs.profile_tables(wh).collect()] == [("bronze", "t", "table", 3)]
    assert sorted(map(tuple, jobs.profile_columns(wh).collect())) == [("bronze", "t", "a", 1, "int", 1), ("bronze", "t", "b", 2, "string", 2)]


def test_reports_over_stored_warehouse(spark, clean_feeds, scratch):
    from tiermart.plans import reports
    from tiermart.plans.gold import StoredStar

    wh = Warehouse(spark, scratch)
    jobs.refresh(jobs.Run(wh, AS_OF), clean_feeds)
    stored = StoredStar.read(wh, AS_OF)
    rebuilt = Star(read_feed_tables(spark, os.path.join(data_root(), "sf0.001")), AS_OF)
    a = reports.revenue_by_category(stored.fact_sales, stored.dim_products).collect()
    b = reports.revenue_by_category(rebuilt.fact_sales, rebuilt.dim_products).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_register_catalog_exposes_current_versions(spark, clean_feeds, scratch):
    wh = Warehouse(spark, scratch)
    jobs.refresh(jobs.Run(wh, AS_OF), clean_feeds)
    names = wh.register_catalog()
    assert len(names) == 15 and "gold.fact_sales" in names
    assert spark.sql("SELECT count(*) FROM gold.fact_sales").first()[0] == wh.read_table("gold", "fact_sales").count()
    jobs.refresh(jobs.Run(wh, AS_OF), clean_feeds)
    wh.register_catalog()
    top = spark.sql(
        "SELECT p.category, sum(f.sales_amount) AS total FROM gold.fact_sales f "
        "LEFT JOIN gold.dim_products p ON p.product_key = f.product_key GROUP BY p.category ORDER BY total DESC"
    ).first()
    assert top.total > 0
