"""Every gate check passes on clean rows and finds its own planted defect."""

import datetime as dt

import pytest

from tiermart.plans import quality as qa

D = dt.date
AS_OF = D(2026, 1, 1)

CUST = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
PRD = "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
SLS = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity int, sls_price bigint"
AZ = "cid string, bdate date, gen string"
LOC = "cid string, cntry string"
CAT = "id string, cat string, subcat string, maintenance string"

CLEAN = {
    "crm_cust_info": [(1, "CU1", "A", "B", "Single", "Male", D(2020, 1, 1)), (2, "CU2", "C", "D", "n/a", "n/a", None)],
    "crm_prd_info": [(10, "AA_BB", "X1", "Bike", 0, "Road", D(2020, 1, 1), D(2020, 12, 31)),
                     (11, "AA_BB", "X1", "Bike", 5, "Road", D(2021, 1, 1), None)],
    "crm_sales_details": [("SO1", "X1", 1, D(2021, 2, 1), D(2021, 2, 1), D(2021, 2, 9), 100, 2, 50)],
    "erp_cust_az12": [("CU1", D(1980, 5, 5), "Male"), ("CU2", None, "n/a")],
    "erp_loc_a101": [("CU1", "Germany")],
    "erp_px_cat_g1v2": [("AA_BB", "Bikes", "Road", "Yes")],
}
SCHEMAS = {"crm_cust_info": CUST, "crm_prd_info": PRD, "crm_sales_details": SLS, "erp_cust_az12": AZ,
           "erp_loc_a101": LOC, "erp_px_cat_g1v2": CAT}

# One planted defect per check: (table, extra row, check it must trip).
PLANTED = [
    ("crm_cust_info", (1, "CU9", "E", "F", "n/a", "n/a", D(2020, 1, 1)), "crm_cust_info: null/duplicate cst_id"),
    ("crm_cust_info", (None, "CU8", "E", "F", "n/a", "n/a", None), "crm_cust_info: null/duplicate cst_id"),
    ("crm_cust_info", (3, " CU3", "E", "F", "n/a", "n/a", None), "crm_cust_info: unwanted spaces in cst_key"),
    ("crm_prd_info", (10, "AA_BB", "X2", "Helmet", 1, "n/a", D(2020, 1, 1), None), "crm_prd_info: null/duplicate prd_id"),
    ("crm_prd_info", (12, "AA_BB", "X3", "Helmet ", 1, "n/a", D(2020, 1, 1), None), "crm_prd_info: unwanted spaces in prd_nm"),
    ("crm_prd_info", (13, "AA_BB", "X4", "Glove", -4, "n/a", D(2020, 1, 1), None), "crm_prd_info: null/negative prd_cost"),
    ("crm_prd_info", (14, "AA_BB", "X5", "Glove", None, "n/a", D(2020, 1, 1), None), "crm_prd_info: null/negative prd_cost"),
    ("crm_prd_info", (15, "AA_BB", "X6", "Glove", 1, "n/a", D(2020, 1, 2), D(2020, 1, 1)), "crm_prd_info: prd_end_dt before prd_start_dt"),
    ("crm_sales_details", ("SO2", "X1", 1, D(2021, 3, 9), D(2021, 3, 1), D(2021, 3, 20), 100, 2, 50), "crm_sales_details: order date after ship/due date"),
    ("crm_sales_details", ("SO3", "X1", 1, D(2021, 3, 1), D(2021, 3, 1), D(2021, 3, 2), 90, 2, 50), "crm_sales_details: sales != quantity * price"),
    ("crm_sales_details", ("SO4", "X1", 1, D(2021, 3, 1), D(2021, 3, 1), D(2021, 3, 2), None, 2, 50), "crm_sales_details: sales != quantity * price"),
    ("erp_cust_az12", ("CU1", D(1899, 12, 31), "Male"), "erp_cust_az12: birthdate out of range"),
    ("erp_px_cat_g1v2", ("CC_DD", "Parts", "Chains ", "No"), "erp_px_cat_g1v2: unwanted spaces"),
]


def silver(spark, extra=None):
    rows = {t: list(r) for t, r in CLEAN.items()}
    if extra:
        rows[extra[0]].append(extra[1])
    return {t: spark.createDataFrame(rows[t], SCHEMAS[t]) for t in rows}


def report(spark, tables):
    return {r.check_name: r.violations for r in qa.silver_quality_report(tables, AS_OF).collect()}


def test_clean_silver_passes(spark):
    counts = report(spark, silver(spark))
    assert list(counts) == list(qa.SILVER_CHECKS) and set(counts.values()) == {0}
    assert qa.silver_gate(silver(spark), AS_OF).count() == 10


def test_empty_silver_passes(spark):
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    assert set(report(spark, empty).values()) == {0}


@pytest.mark.parametrize("table,row,check", PLANTED, ids=[f"{c}-{i}" for i, (_, _, c) in enumerate(PLANTED)])
def test_each_silver_check_finds_its_defect(spark, table, row, check):
    counts = report(spark, silver(spark, (table, row)))
    assert counts[check] == 1
    assert all(v == 0 for name, v in counts.items() if name != check), counts
    with pytest.raises(qa.QualityGateError) as err:
        qa.silver_gate(silver(spark, (table, row)), AS_OF)
    assert list(err.value.failures) == [check]


def test_gold_checks(spark):
    dims_c = spark.createDataFrame([(1, 1), (2, 2), (2, 3)], "customer_key bigint, customer_id bigint")
    dims_p = spark.createDataFrame([(1, "X1"), (2, "X2")], "product_key bigint, product_number string")
    fact = spark.createDataFrame(
        [("SO1", 1, 1), ("SO2", None, 1), ("SO3", 9, 3), ("SO4", 2, None)], "order_number string, product_key bigint, customer_key bigint"
    )
    counts = {r.check_name: r.violations for r in qa.gold_quality_report(fact, dims_p, dims_c).collect()}
    assert counts == {
        "dim_customers: duplicate customer_key": 1,
        "dim_products: duplicate product_key": 0,
        "fact_sales: orphaned customer/product key": 3,
    }
    rel = sorted((r.relationship, r.key_value) for r in qa.fact_relationship_violations(fact, dims_p, dims_c).collect())
    assert rel == [("customer_key", 3), ("product_key", 9)]
    with pytest.raises(qa.QualityGateError) as err:
        qa.gold_gate(fact, dims_p, dims_c)
    assert set(err.value.failures) == {"dim_customers: duplicate customer_key", "fact_sales: orphaned customer/product key"}
