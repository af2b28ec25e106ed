"""Bring a stored warehouse up to date from a delivery of new customers and order lines.

A full load rebuilds every table. Between full loads, :func:`apply_delivery` merges new
customer records into silver and gold and adds the new order lines, so its work grows with the delivery.
Customer keys that were given out stay with their customer. Order lines whose customer is
unknown wait in a part of the fact of their own until a delivery brings the customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.operators import assign_surrogate_key, resolve_keys, stamp_load_time
from tiermart.plans import gold as gd
from tiermart.plans import silver as sv
from tiermart.plans.jobs import Run, in_key_parts, merge_rows, newer_customers, silver_tables
from tiermart.sources import Warehouse
from tiermart.sources.warehouse import PART, new_run_id

#: Part of the fact with the order lines of unknown customers.
WAITING = "waiting"
#: Part with the order lines of the last full load.
FULL_LOAD = "full"
#: Log of the last customer key given out by each load, so that no key is ever used again.
KEY_LOG = "customer_keys"
#: Log of deliveries that change how many rows a known customer has.
RESIZED_LOG = "resized_customers"


def load_star(run: Run) -> None:
    """Store the star schema of all silver tables, ready for deliveries.

    The fact has the columns of ``fact_sales`` and the ``customer_id`` of each line.
    """
    wh, s = run.warehouse, silver_tables(run.warehouse)
    customers = gd.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    wh.replace_parts(in_key_parts(customers, "customer_id"), "gold", "dim_customers", run.run_id)
    _log_last_key(wh)
    wh.replace_table(gd.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]), "gold", "dim_products", run.run_id)
    _load_fact(wh)


def _log_last_key(wh: Warehouse) -> None:
    wh.append(wh.read_table("gold", "dim_customers").agg(F.coalesce(F.max("customer_key"), F.lit(0)).alias("last_key")), KEY_LOG)


def _load_fact(wh: Warehouse) -> None:
    """Build the fact from all silver order lines, in parts by the delivery that brought them."""
    lines = [wh.read_table("silver", "crm_sales_details", [part]).withColumn(PART, F.lit(part or FULL_LOAD)) for part in wh.current_parts("silver", "crm_sales_details")]
    wh.replace_parts(_with_customers(wh, _with_products(wh, reduce(DataFrame.unionByName, lines))), "gold", "fact_sales", new_run_id())


def _with_products(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Order lines under their names in the fact, with the product key but without that of the customer."""
    products = wh.read_table("gold", "dim_products").select("product_key", F.col("product_number").alias("_number"))
    named = {
        "sls_ord_num": "order_number", "sls_cust_id": "customer_id", "sls_order_dt": "order_date", "sls_ship_dt": "shipping_date",
        "sls_due_dt": "due_date", "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price", PART: PART,
    }
    return lines.join(products, F.col("sls_prd_key") == F.col("_number"), "left").select("product_key", *(F.col(c).alias(name) for c, name in named.items()))


def _with_customers(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Give each line the key of its customer, or put it into the waiting part."""
    customers = wh.read_table("gold", "dim_customers")
    keyed = resolve_keys(lines, [(customers, "customer_id", "customer_key", "customer_id")], spread_by="order_number")
    return keyed.withColumn(PART, F.when(F.col("customer_key").isNull(), WAITING).otherwise(F.col(PART)))


def _merge_dimension(wh: Warehouse, newer: DataFrame, delivery: str) -> None:
    """Merge silver customers into the dimension, and note it if one that was known has more or fewer rows now.

    A customer has a row for each combination of its ERP records. The rows keep the customer's
    keys in order; further rows and new customers get keys that were never used.
    """
    s = silver_tables(wh)
    rows = gd.conformed_customers(newer, s["erp_cust_az12"], s["erp_loc_a101"])
    stored = wh.read_table("gold", "dim_customers").join(newer.select(F.col("cst_id").alias("customer_id")), "customer_id", "left_semi")
    copies = Window.partitionBy("customer_id")
    keys = stored.select(F.col("customer_id").alias("_id"), "customer_key", F.row_number().over(copies.orderBy("customer_key")).alias("_place"))
    placed = rows.withColumn("_copy", F.row_number().over(copies.orderBy(*rows.columns)))
    keyed = placed.join(keys, (F.col("customer_id") == F.col("_id")) & (F.col("_copy") == F.col("_place")), "left").drop("_copy", "_id", "_place")
    last_key = wh.read_log(KEY_LOG).agg(F.max("last_key")).first()[0]
    fresh = assign_surrogate_key(keyed.where(F.col("customer_key").isNull()).drop("customer_key"), ["customer_id"], "customer_key")
    fresh = fresh.withColumn("customer_key", F.col("customer_key") + last_key)
    before, now = (df.groupBy("customer_id").agg(F.count(F.lit(1)).alias(n)) for df, n in ((stored, "_before"), (rows, "_now")))
    if not before.join(now, "customer_id").where("_before != _now").isEmpty():
        wh.append(wh.spark.createDataFrame([(delivery,)], "delivery string"), RESIZED_LOG)
    known = keyed.where(F.col("customer_key").isNotNull()).select(*fresh.columns)
    merge_rows(wh, known.unionByName(fresh), "gold", "dim_customers", "customer_id")
    _log_last_key(wh)


def apply_delivery(run: Run, delivery: str, customers: DataFrame, sales: DataFrame) -> bool:
    """Add the raw customers and order lines of one delivery to silver and gold; return whether it was new.

    ``delivery`` names it, in letters, digits, ``-`` and ``_``. One that the fact already holds changes nothing; one
    that stopped half-way is completed. The result equals a full load of everything delivered,
    but for the numbers used as customer keys. Deliveries that a later full load contains must not be applied after it.
    """
    wh = run.warehouse
    if delivery in wh.current_parts("gold", "fact_sales"):
        return False
    newer = newer_customers(wh, customers, run.load_time)
    # Gold first: if the run stops in between, silver still tells which customers are new.
    _merge_dimension(wh, newer.drop("dwh_create_date"), delivery)
    merge_rows(wh, newer, "silver", "crm_cust_info", "cst_id")
    lines = stamp_load_time(sv.clean_sales(sales), run.load_time).withColumn(PART, F.lit(delivery))
    wh.update_parts(lines, "silver", "crm_sales_details", new_run_id(), emptied=[delivery])
    resized = wh.read_log(RESIZED_LOG)
    if resized is not None and not resized.where(F.col("delivery") == delivery).isEmpty():
        # Lines of known customers change in number, wherever they are.
        _load_fact(wh)
        return True
    added = _with_products(wh, wh.read_table("silver", "crm_sales_details", [delivery]).withColumn(PART, F.lit(delivery)))
    if WAITING in wh.current_parts("gold", "fact_sales"):
        waiting = wh.read_table("gold", "fact_sales", [WAITING]).drop("customer_key").withColumn(PART, F.lit(delivery))
        added = added.unionByName(waiting)
    wh.update_parts(_with_customers(wh, added), "gold", "fact_sales", new_run_id(), emptied=[delivery, WAITING])
    return True


def sales_by_customer(wh: Warehouse) -> DataFrame:
    """Order lines and total sales per customer id, found through the customer key; unmatched lines form a NULL row."""
    totals = wh.read_table("gold", "fact_sales").groupBy("customer_key").agg(F.count(F.lit(1)).alias("order_lines"), F.sum("sales_amount").alias("total_sales"))
    customers = wh.read_table("gold", "dim_customers").select("customer_key", "customer_id")
    return totals.join(customers, "customer_key", "left").groupBy("customer_id").agg(F.sum("order_lines").alias("order_lines"), F.sum("total_sales").alias("total_sales"))
