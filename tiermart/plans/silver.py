"""Silver models: one cleansed table per raw feed, no joins between feeds.

Each model is a pure ``DataFrame -> DataFrame`` function over a bronze
table. Repairs read raw values only, so every model is written as a single
``select`` over the raw columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions import (
    decode_codes,
    default_nulls,
    expand_aliases,
    null_future_dates,
    parse_int_date,
    remove_separator,
    repair_amount,
    repair_price,
    strip_prefix,
    to_calendar_date,
    trim_spaces,
    unify_synonyms,
)
from tiermart.operators import derive_validity, drop_null_keys, latest_per_key, split_composite_key

# Code tables of the source systems: raw code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender spellings per label (compared trimmed, ignoring case).
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# Country aliases (compared trimmed, case-sensitive); other names pass through.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# Prefix some ERP customer ids carry in front of the CRM customer number.
ERP_ID_PREFIX = "NAS"


def clean_customers(raw: DataFrame) -> DataFrame:
    """Latest record per CRM customer id, names trimmed, codes decoded.

    Rows without an id are dropped. Per id the row with the greatest create
    date wins (a NULL date loses); ties are decided by the other columns.
    """
    latest = latest_per_key(drop_null_keys(raw, ["cst_id"]), ["cst_id"], ["cst_create_date"])
    return latest.select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def clean_products(raw: DataFrame, missing_cost: int | None = 0) -> DataFrame:
    """Every product version with its key split and its validity rebuilt.

    ``cat_id`` is the 5-character category prefix with ``-`` as ``_``; the
    new ``prd_key`` is the raw key from character 7. The raw end date is
    ignored: a version ends the day before the next version of the same raw
    key starts, and the latest version is open (NULL end). ``missing_cost``
    stands for an unknown cost; None keeps it NULL.
    """
    dated = raw.withColumn("_start", to_calendar_date("prd_start_dt"))
    history = derive_validity(dated, ["prd_key"], "_start", "_end", tiebreak=["prd_id"])
    split = split_composite_key(history, "prd_key", "cat_id", "_code")
    return split.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        "cat_id",
        F.col("_code").alias("prd_key"),
        "prd_nm",
        F.coalesce("prd_cost", F.lit(missing_cost)).cast("int").alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("_start").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    )


def clean_sales(raw: DataFrame, integer_math: bool = True, strict_dates: bool = False) -> DataFrame:
    """Order lines with parsed dates and repaired amount and price; no line dropped."""
    amount, qty, price = "sls_sales", "sls_quantity", "sls_price"
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        parse_int_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        repair_amount(amount, qty, price).alias("sls_sales"),
        F.col(qty).cast("int").alias("sls_quantity"),
        repair_price(amount, qty, price, integer_math).alias("sls_price"),
    )


def clean_demographics(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """ERP demographics: id without the ``NAS`` prefix, no future birth date, unified gender."""
    return raw.select(
        strip_prefix("cid", ERP_ID_PREFIX).alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        unify_synonyms("gen", ERP_GENDER).alias("gen"),
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """ERP locations: id without hyphens, standard country names."""
    return raw.select(
        remove_separator("cid", "-").alias("cid"),
        expand_aliases("cntry", COUNTRY_ALIASES).alias("cntry"),
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Product categories, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


SILVER_MODELS = {
    "crm_cust_info": "clean_customers",
    "crm_prd_info": "clean_products",
    "crm_sales_details": "clean_sales",
    "erp_cust_az12": "clean_demographics",
    "erp_loc_a101": "clean_locations",
    "erp_px_cat_g1v2": "clean_categories",
}


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """All six silver tables, keyed by feed name, from the bronze tables."""
    return {
        "crm_cust_info": clean_customers(bronze["crm_cust_info"]),
        "crm_prd_info": clean_products(bronze["crm_prd_info"]),
        "crm_sales_details": clean_sales(bronze["crm_sales_details"]),
        "erp_cust_az12": clean_demographics(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": clean_locations(bronze["erp_loc_a101"]),
        "erp_px_cat_g1v2": clean_categories(bronze["erp_px_cat_g1v2"]),
    }
