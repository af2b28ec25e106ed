"""Declared schemas of the six raw feeds, as the bronze layer stores them."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S, _I, _L, _D, _T = StringType(), IntegerType(), LongType(), DateType(), TimestampNTZType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Bronze schemas, one per feed, in file column order. Every column is nullable.
BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I), ("prd_line", _S),
        ("prd_start_dt", _T), ("prd_end_dt", _T),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L), ("sls_order_dt", _I),
        ("sls_ship_dt", _I), ("sls_due_dt", _I), ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
    ),
    "erp_cust_az12": _schema(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _schema(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _schema(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}
