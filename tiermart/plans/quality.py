"""Data-quality rules for silver and gold, the gate reports and the gates.

Each ``*_violations`` function returns violating rows (empty passes). The
reports fuse every check over a table into one aggregation pass and give
one count per check; a gate collects that small report (one row per
check) and fails the run when any count is above zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.functions import repair_amount
from tiermart.operators import (
    check_amount,
    check_date_order,
    check_int_date,
    check_non_negative,
    check_primary_key,
    check_relationship,
    check_unique,
    find_orphans,
    value_domains as _value_domains,
)
from tiermart.operators.checks import amount_inconsistent, date_out_of_range, untrimmed

EARLIEST_BIRTHDATE = dt.date(1900, 1, 1)


class QualityGateError(RuntimeError):
    """Raised by a gate; ``failures`` maps each failed check to its violation count."""

    def __init__(self, layer: str, failures: dict[str, int]):
        self.layer = layer
        self.failures = failures
        detail = "; ".join(f"{name}: {count}" for name, count in failures.items())
        super().__init__(f"{layer} quality gate failed on {len(failures)} check(s): {detail}")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- silver checks --------------------------------------------------------


def silver_key_violations(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids that are NULL or repeated, with their row counts."""
    parts = [
        check_primary_key(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "row_count"
        )
        for df, key, name in ((customers, "cst_id", "crm_cust_info"), (products, "prd_id", "crm_prd_info"))
    ]
    return _union(parts)


def not_null_key_violations(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Number of NULL ids in silver customers and products (two rows, zeros included)."""
    parts = [
        df.agg(F.count_if(F.col(key).isNull()).cast("bigint").alias("null_rows")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "null_rows"
        )
        for df, key, name in ((customers, "cst_id", "crm_cust_info"), (products, "prd_id", "crm_prd_info"))
    ]
    return _union(parts)


# Text columns that must carry no outer spaces, per silver table.
TRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_key"],
    "crm_prd_info": ["prd_nm"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def untrimmed_text_violations(customers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per input row and checked column holding leading or trailing spaces."""
    tables = {"crm_cust_info": customers, "crm_prd_info": products, "erp_px_cat_g1v2": categories}
    parts = [
        tables[t].where(untrimmed(c)).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value")
        )
        for t, cols in TRIMMED_COLUMNS.items()
        for c in cols
    ]
    return _union(parts)


def product_cost_violations(products: DataFrame) -> DataFrame:
    """Product versions with a negative or missing cost."""
    return check_non_negative(products, "prd_cost").select("prd_id", "prd_cost")


def product_date_order_violations(products: DataFrame) -> DataFrame:
    """Product versions that end before they start."""
    return check_date_order(products, "prd_start_dt", ["prd_end_dt"]).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def sales_date_order_violations(sales: DataFrame) -> DataFrame:
    """Order lines whose order date falls after their ship or due date."""
    return check_date_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def bronze_sales_date_violations(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that cannot be valid ``yyyymmdd`` numbers in 1900-01-01..2050-01-01."""
    return check_int_date(raw_sales, "sls_due_dt")


def sales_amount_violations(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent (amount, quantity, price) triples, sorted."""
    return check_amount(sales, "sls_sales", "sls_quantity", "sls_price")


def birthdate_range_violations(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct birth dates before 1900 or after ``as_of``."""
    return demographics.where(date_out_of_range("bdate", EARLIEST_BIRTHDATE, as_of)).select("bdate").distinct()


def value_domains(silver: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of the decoded and standardised silver columns."""
    return _value_domains(
        [
            (silver["crm_cust_info"], ["cst_marital_status"]),
            (silver["crm_prd_info"], ["prd_line"]),
            (silver["erp_cust_az12"], ["gen"]),
            (silver["erp_loc_a101"], ["cntry"]),
            (silver["erp_px_cat_g1v2"], ["maintenance"]),
        ]
    )


# ---- gold checks ----------------------------------------------------------


def gold_key_duplicates(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Surrogate key values occurring more than once in either dimension."""
    parts = [
        check_unique(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "duplicate_count"
        )
        for df, key, name in ((customers, "customer_key", "dim_customers"), (products, "product_key", "dim_products"))
    ]
    return _union(parts)


def erp_duplicate_ids(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Natural keys held by several dimension rows, which multiply fact lines."""
    parts = [
        check_unique(df, key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "duplicate_count"
        )
        for df, key, name in ((customers, "customer_id", "dim_customers"), (products, "product_number", "dim_products"))
    ]
    return _union(parts)


def fact_orphans(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact lines whose product or customer key is NULL or unknown, each once."""
    return find_orphans(fact, [(products, "product_key"), (customers, "customer_key")])


def fact_relationship_violations(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Non-NULL fact keys without a parent row (NULL keys pass)."""
    parts = [
        check_relationship(fact, key, dim, key).select(
            F.lit(key).alias("relationship"), F.col(key).alias("key_value")
        )
        for dim, key in ((customers, "customer_key"), (products, "product_key"))
    ]
    return _union(parts)


# ---- reports and gates ----------------------------------------------------

SILVER_CHECKS = (
    "crm_cust_info: null/duplicate cst_id",
    "crm_cust_info: unwanted spaces in cst_key",
    "crm_prd_info: null/duplicate prd_id",
    "crm_prd_info: unwanted spaces in prd_nm",
    "crm_prd_info: null/negative prd_cost",
    "crm_prd_info: prd_end_dt before prd_start_dt",
    "crm_sales_details: order date after ship/due date",
    "crm_sales_details: sales != quantity * price",
    "erp_cust_az12: birthdate out of range",
    "erp_px_cat_g1v2: unwanted spaces",
)

GOLD_CHECKS = (
    "dim_customers: duplicate customer_key",
    "dim_products: duplicate product_key",
    "fact_sales: orphaned customer/product key",
)


def _as_rows(df: DataFrame) -> DataFrame:
    """Unpivot a one-row frame of counts into ``(check_name, violations)`` rows."""
    return df.unpivot([], [F.col(f"`{n}`") for n in df.columns], "check_name", "violations")


def _ordered(report: DataFrame, names: tuple[str, ...]) -> DataFrame:
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("check_name"))
    return report.orderBy(position).select("check_name", F.col("violations").cast("bigint").alias("violations"))


def silver_quality_report(silver: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """The ten silver gate checks with their violation counts, zeros included.

    Row-level checks over one table share one aggregation pass.
    """
    c, p, s = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    d, k = silver["erp_cust_az12"], silver["erp_px_cat_g1v2"]
    n = SILVER_CHECKS

    def count_if(cond, name):
        return F.count_if(cond).cast("bigint").alias(name)

    parts = [
        check_primary_key(c, "cst_id").agg(F.count(F.lit(1)).cast("bigint").alias(n[0])),
        c.agg(count_if(untrimmed("cst_key"), n[1])),
        check_primary_key(p, "prd_id").agg(F.count(F.lit(1)).cast("bigint").alias(n[2])),
        p.agg(
            count_if(untrimmed("prd_nm"), n[3]),
            count_if((F.col("prd_cost") < 0) | F.col("prd_cost").isNull(), n[4]),
            count_if(F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False)), n[5]),
        ),
        s.agg(
            count_if(
                F.coalesce(
                    (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")),
                    F.lit(False),
                ),
                n[6],
            ),
            count_if(amount_inconsistent("sls_sales", "sls_quantity", "sls_price"), n[7]),
        ),
        d.agg(
            F.count_distinct(F.when(date_out_of_range("bdate", EARLIEST_BIRTHDATE, as_of), F.col("bdate")))
            .cast("bigint")
            .alias(n[8])
        ),
        k.agg(count_if(untrimmed("cat") | untrimmed("subcat") | untrimmed("maintenance"), n[9])),
    ]
    return _ordered(_union([_as_rows(x) for x in parts]), n)


def gold_quality_report(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The three gold gate checks with their violation counts, zeros included."""
    n = GOLD_CHECKS
    parts = [
        check_unique(customers, "customer_key").agg(F.count(F.lit(1)).cast("bigint").alias(n[0])),
        check_unique(products, "product_key").agg(F.count(F.lit(1)).cast("bigint").alias(n[1])),
        fact_orphans(fact, products, customers).agg(F.count(F.lit(1)).cast("bigint").alias(n[2])),
    ]
    return _ordered(_union([_as_rows(x) for x in parts]), n)


def enforce(report: DataFrame, layer: str, fail_fast: bool = False) -> DataFrame:
    """Fail with :class:`QualityGateError` naming every check with violations.

    With ``fail_fast`` the error names only the first failing check in
    report order. The report is one row per check, so collecting it is
    bounded. On success the collected report is returned as a DataFrame,
    without recomputing it.
    """
    rows = report.collect()
    failures = {r["check_name"]: int(r["violations"]) for r in rows if r["violations"]}
    if failures:
        if fail_fast:
            first = next(iter(failures))
            failures = {first: failures[first]}
        raise QualityGateError(layer, failures)
    spark = report.sparkSession
    return spark.createDataFrame(
        [(r["check_name"], int(r["violations"])) for r in rows], "check_name string, violations bigint"
    )


def silver_gate(silver: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Stop the refresh before gold when any silver check finds violations."""
    return enforce(silver_quality_report(silver, as_of), "silver")


def gold_gate(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fail the refresh after gold is built when any gold check finds violations."""
    return enforce(gold_quality_report(fact, products, customers), "gold")


# ---- source coverage ------------------------------------------------------


def _known_ids(df: DataFrame, col: str, flag: str) -> DataFrame:
    return df.select(F.col(col).alias(f"_{flag}_id")).where(F.col(f"_{flag}_id").isNotNull()).distinct().withColumn(
        flag, F.lit(True)
    )


def customer_source_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers counted by whether each ERP feed knows their customer number.

    ERP ids are deduplicated before the join, so no customer is counted twice.
    """
    d = _known_ids(demographics, "cid", "has_demographics")
    loc = _known_ids(locations, "cid", "has_location")
    joined = customers.select("cst_key").join(d, F.col("cst_key") == F.col("_has_demographics_id"), "left").join(
        loc, F.col("cst_key") == F.col("_has_location_id"), "left"
    )
    return joined.groupBy(
        F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"),
        F.coalesce("has_location", F.lit(False)).alias("has_location"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def unmatched_erp_records(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP ids, after normalisation, that match no CRM customer number, with row counts.

    ERP rows are counted per id first; only the per-id counts meet the
    customer keys in the anti-join.
    """
    keys = customers.select(F.col("cst_key").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parts = [
        df.groupBy("cid")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .join(keys, F.col("cid") == F.col("_key"), "left_anti")
        .select(F.lit(name).alias("source"), "cid", "row_count")
        for df, name in ((demographics, "erp_cust_az12"), (locations, "erp_loc_a101"))
    ]
    return _union(parts)


# ---- comparing layers and declared types ------------------------------------


def reconcile_revenue(bronze_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Order lines and revenue of each layer, and what changes them on the way.

    Five rows of step, order_lines and amount: ``bronze``; ``repaired``, the lines whose amount cleaning changed and by how much in
    all; ``silver``; ``multiplied``, what repeated natural keys in the dimensions add; and ``gold``. Each layer is read once.
    """
    raw, clean = F.col("sls_sales").cast("bigint"), repair_amount("sls_sales", "sls_quantity", "sls_price")

    def total(amount) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("bigint")

    lines = F.count(F.lit(1))
    layers = [
        bronze_sales.agg(lines.alias("n"), total(raw).alias("amount"), F.count_if(~raw.eqNullSafe(clean)).alias("repaired")),
        silver_sales.agg(lines.alias("n"), total("sls_sales").alias("amount"), F.lit(0).cast("bigint").alias("repaired")),
        fact.agg(lines.alias("n"), total("sales_amount").alias("amount"), F.lit(0).cast("bigint").alias("repaired")),
    ]
    tagged = [df.select(F.lit(i).alias("layer"), "*") for i, df in enumerate(layers)]
    row = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).agg(F.sort_array(F.collect_list(F.struct("layer", "n", "amount", "repaired"))).alias("l"))
    bronze, silver, gold = (F.col("l")[i] for i in range(3))
    steps = [
        ("bronze", bronze["n"], bronze["amount"]),
        ("repaired", bronze["repaired"], silver["amount"] - bronze["amount"]),
        ("silver", silver["n"], silver["amount"]),
        ("multiplied", gold["n"] - silver["n"], gold["amount"] - silver["amount"]),
        ("gold", gold["n"], gold["amount"]),
    ]
    return row.select(F.inline(F.array(*(F.struct(F.lit(s).alias("step"), n.alias("order_lines"), a.alias("amount")) for s, n, a in steps))))


#: Types that the warehouse declares for silver columns: whole numbers and texts, with what fits.
INT_RANGE = (-2147483648, 2147483647)
TEXT_LENGTH = 50


def type_misfits(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Values of each silver text or whole-number column that its declared type cannot hold, zeros included.

    Returns table_name, column_name, declared_type (``int`` or ``nvarchar(50)``) and misfits. NULL fits. One pass per table.
    """
    reports = []
    for table, df in silver.items():
        checks = []
        for name, kind in df.dtypes:
            if kind == "string":
                checks.append((name, f"nvarchar({TEXT_LENGTH})", F.char_length(name) > TEXT_LENGTH))
            elif kind in ("int", "bigint"):
                checks.append((name, "int", ~F.col(name).between(*INT_RANGE)))
        found = F.array(
            *(F.struct(F.lit(name).alias("column_name"), F.lit(declared).alias("declared_type"), F.count_if(misfit).alias("misfits")) for name, declared, misfit in checks)
        )
        reports.append(df.agg(found.alias("found")).select(F.lit(table).alias("table_name"), F.inline("found")))
    return reduce(DataFrame.unionByName, reports)
