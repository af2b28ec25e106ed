"""Streaming versions of the silver cleaning and of two gold aggregates.

The small aggregate tables are rewritten whole each micro-batch, as a new version
through :class:`~tiermart.sources.warehouse.Warehouse`; customers are merged into the stored silver table.
A replayed batch writes the same rows again, so results stay exactly-once, also when a stream
starts over with a new checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiermart.operators import stamp_load_time, star_join
from tiermart.plans.gold import fact_sales
from tiermart.plans.jobs import in_key_parts, merge_rows, newer_customers
from tiermart.plans.silver import clean_customers, clean_sales
from tiermart.sources import BRONZE_SCHEMAS, Warehouse
from tiermart.sources.warehouse import new_run_id


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files at ``path`` (a folder or a glob) as a stream of feed ``name``.

    A micro-batch takes all files that have arrived, or ``max_files_per_trigger`` of them.
    """
    stream = spark.readStream.schema(BRONZE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(path)


def _start(writer, checkpoint: str, once: bool, interval: str) -> StreamingQuery:
    """Start with progress kept in ``checkpoint``: process what is there and
    stop (``once``), or run continuously with one micro-batch per ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


# ---- order lines ----------------------------------------------------------


def stream_clean_sales(
    raw: DataFrame, sink: str, checkpoint: str, once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Clean each arriving order line and append it to the silver sales folder ``sink``.

    The file sink records committed files in its own log, so readers of
    ``sink`` see every line exactly once, also after a restart.
    """
    writer = clean_sales(raw).writeStream.format("parquet").outputMode("append").option("path", sink)
    return _start(writer, checkpoint, once, interval)


def _write_versions(warehouse: Warehouse, layer: str, name: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        warehouse.replace_table(batch, layer, name, new_run_id())

    return write


def stream_daily_sales(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str, once: bool = True, interval: str = "1 minute"
) -> list[StreamingQuery]:
    """Keep daily totals by order date: lines, distinct orders, units and sales.

    Two stateful queries: line totals per day, and distinct orders per day
    after dropping repeated (day, order) pairs. A late line updates its own
    day's state whenever it arrives. Results go to the gold tables
    ``daily_line_totals`` and ``daily_order_counts``; :func:`daily_sales`
    combines them.
    """
    lines = clean_sales(raw).select(F.col("sls_order_dt").alias("order_date"), "sls_ord_num", "sls_quantity", "sls_sales")
    totals = lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
        F.sum("sls_sales").alias("sales"),
    )
    orders = (
        lines.where(F.col("sls_ord_num").isNotNull())
        .dropDuplicates(["order_date", "sls_ord_num"])
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    queries = []
    for df, name in ((totals, "daily_line_totals"), (orders, "daily_order_counts")):
        writer = df.writeStream.outputMode("complete").foreachBatch(_write_versions(warehouse, "gold", name))
        queries.append(_start(writer, f"{checkpoint.rstrip('/')}/{name}", once, interval))
    return queries


def daily_sales(warehouse: Warehouse) -> DataFrame:
    """Daily totals from the two tables :func:`stream_daily_sales` maintains."""
    totals = warehouse.read_table("gold", "daily_line_totals")
    orders = warehouse.read_table("gold", "daily_order_counts").withColumnRenamed("order_date", "_day")
    joined = totals.join(orders, totals["order_date"].eqNullSafe(orders["_day"]), "left")
    return joined.select(
        "order_date", "lines", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "quantity", "sales"
    )


def stream_revenue_by_category(
    raw: DataFrame,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain revenue per product category as order lines arrive.

    Each line is cleaned and keyed against the static dimensions exactly as
    the sales fact is built, then summed per category in Spark's state
    store. The result table ``revenue_by_category`` holds one row per
    category.
    """
    fact = fact_sales(clean_sales(raw), dim_products, dim_customers)
    named = star_join(fact, dim_products, "product_key", ["category"])
    revenue = named.groupBy("category").agg(F.sum("sales_amount").alias("total_revenue"))
    writer = revenue.writeStream.outputMode("complete").foreachBatch(
        _write_versions(warehouse, "gold", "revenue_by_category")
    )
    return _start(writer, checkpoint, once, interval)


# ---- customers ------------------------------------------------------------


def stream_latest_customers(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str, once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Merge customer records into the stored silver customers as they arrive.

    Each micro-batch rewrites only the parts of the table that hold its newer records. A record
    that arrives late and is older than the stored one never wins, and a batch that is merged again changes nothing.
    The first batch creates the table if there is none.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        load_time = dt.datetime.now().replace(microsecond=0)
        if warehouse.current_parts("silver", "crm_cust_info"):
            newer = newer_customers(warehouse, batch, load_time)
            merge_rows(warehouse, newer, "silver", "crm_cust_info", "cst_id")
        elif not batch.isEmpty():
            first = stamp_load_time(clean_customers(batch), load_time)
            warehouse.replace_parts(in_key_parts(first, "cst_id"), "silver", "crm_cust_info", new_run_id())

    return _start(raw.writeStream.foreachBatch(merge), checkpoint, once, interval)


def latest_customers(warehouse: Warehouse) -> DataFrame:
    """The stored silver customers, without their load time."""
    return warehouse.read_table("silver", "crm_cust_info").drop("dwh_create_date")
