"""Gold star schema: customer and product dimensions and the sales fact.

Dimensions carry dense surrogate keys numbered in a fixed order. They are
materialised when numbered, so the fact resolves its keys against exactly
the rows a report later reads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions import prefer_source
from tiermart.operators import assign_surrogate_key, conform_columns, current_versions, enrich, lookup, resolve_keys
from tiermart.plans import silver as sv


# Silver product columns and their business names in the product dimension.
PRODUCT_COLUMNS = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}


def conformed_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per CRM customer and matching ERP rows, without a surrogate key.

    Demographics and locations join on the customer number; repeated ERP
    ids multiply rows, a missing match leaves NULLs. CRM gender wins unless
    it is ``n/a``.
    """
    d = demographics.select(F.col("cid").alias("_d_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    joined = enrich(customers, "cst_key", [(d, "_d_cid"), (loc, "_l_cid")])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The conformed customers keyed 1..N by customer id."""
    return assign_surrogate_key(conformed_customers(customers, demographics, locations), ["customer_id"], "customer_key")


def conformed_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, without a surrogate key."""
    current = current_versions(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = lookup(current, cats, "cat_id", "_cat_id")
    return conform_columns(joined, PRODUCT_COLUMNS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The conformed products keyed by start date and number."""
    return assign_surrogate_key(conformed_products(products, categories), ["start_date", "product_number"], "product_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every cleaned order line keyed to both dimensions by surrogate key.

    Lines match the current product version by product number and the
    customer by id; an unmatched line keeps a NULL key, and a natural key
    held by several dimension rows multiplies the line.
    """
    keyed = resolve_keys(
        sales,
        [
            (products, "product_number", "product_key", "sls_prd_key"),
            (customers, "customer_id", "customer_key", "sls_cust_id"),
        ],
        spread_by="sls_ord_num",
    )
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


@dataclass
class Star:
    """Silver tables and the gold star schema of one run, built on first use.

    Only the parts a report touches are computed; each dimension is
    numbered once per ``Star`` and reused by the fact and every report.
    """

    bronze: dict[str, DataFrame]
    as_of: dt.date

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return sv.build_silver(self.bronze, self.as_of)

    @cached_property
    def customers(self) -> DataFrame:
        """Customers for reports that show no key: nothing is numbered or written."""
        s = self.silver
        return conformed_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])

    @cached_property
    def products(self) -> DataFrame:
        """Products for reports that show no key: nothing is numbered or written."""
        return conformed_products(self.silver["crm_prd_info"], self.silver["erp_px_cat_g1v2"])

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])

    @cached_property
    def dim_products(self) -> DataFrame:
        s = self.silver
        return dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.silver["crm_sales_details"], self.dim_products, self.dim_customers)


@dataclass
class StoredStar:
    """Silver and gold as a stored warehouse holds them, for reports over a
    finished refresh instead of rebuilding from raw tables."""

    silver: dict[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    as_of: dt.date

    @classmethod
    def read(cls, warehouse, as_of: dt.date) -> "StoredStar":
        names = list(sv.SILVER_MODELS)
        return cls(
            silver={n: warehouse.read_table("silver", n).drop("dwh_create_date") for n in names},
            **warehouse.read_set("gold", ("dim_customers", "dim_products", "fact_sales")),
            as_of=as_of,
        )
