"""Version history: customer record versions and order lines matched to the
product version valid on their order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.functions import decode_codes, trim_spaces
from tiermart.operators import derive_validity, latest_per_key
from tiermart.plans.silver import CRM_GENDER, MARITAL_STATUS, clean_products


def customer_versions(raw: DataFrame) -> DataFrame:
    """Each customer's record history as validity ranges.

    One version per (id, create date); a version is valid until the day
    before the next later one, and the latest is current. Rows without an
    id or a date are left out. Repeated records of one version are reduced
    inside each task before the shuffle.
    """
    dated = raw.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    one_per_date = latest_per_key(dated, ["cst_id", "cst_create_date"], [])
    history = derive_validity(one_per_date, ["cst_id"], "cst_create_date", "valid_to")
    return history.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def sales_with_version_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Attach to each order line every product version valid on its order date.

    An equi-join on the product code with the validity range as an extra
    join condition; a line with no valid version is kept once with NULLs.
    """
    versions = (
        products.select(
            F.col("prd_key").alias("_code"),
            F.col("prd_start_dt").alias("_from"),
            F.col("prd_end_dt").alias("_to"),
            "prd_id",
            "cat_id",
            "prd_cost",
            "prd_line",
        )
    )
    cond = (
        (F.col("sls_prd_key") == F.col("_code"))
        & (F.col("sls_order_dt") >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col("sls_order_dt") <= F.col("_to")))
    )
    return sales.join(versions, cond, "left").select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "prd_id", "cat_id", "prd_cost", "prd_line"
    )


def product_cost_history(raw: DataFrame) -> DataFrame:
    """Each product version's cost next to the previous version's cost.

    Versions of one product (category id and product code) are ordered by
    start date, then id; the first version has no previous cost. Where
    either cost is unknown, so is the change.
    """
    products = clean_products(raw, missing_cost=None)
    versions = Window.partitionBy("cat_id", "prd_key").orderBy(
        F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()
    )
    previous = F.lag("prd_cost").over(versions)
    return products.select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_start_dt", "prd_cost", previous.alias("previous_cost")
    ).withColumn("cost_change", F.col("prd_cost") - F.col("previous_cost"))
