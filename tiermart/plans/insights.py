"""Analyses that plan purchasing, pricing and campaigns: baskets, profit, forecasts and likely buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.operators import star_join


def bought_together(raw_sales: DataFrame, companions: int = 5) -> DataFrame:
    """The products most often bought in the same order as each product.

    Returns product_code, rank, companion_code, shared_orders (orders that hold both), share (of
    the orders that hold the product) and lift (share over the companion's share of all orders). Ties are ranked by code.
    Repeated lines and quantities do not matter; lines without an order number or product are left out.
    """
    baskets = raw_sales.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("code")).dropna().distinct()
    orders = baskets.groupBy("code").agg(F.count(F.lit(1)).alias("orders"))
    other = baskets.select(F.col("order").alias("_order"), F.col("code").alias("companion_code"))
    together = baskets.join(other, (F.col("order") == F.col("_order")) & (F.col("code") != F.col("companion_code")))
    counts = together.groupBy("code", "companion_code").agg(F.count(F.lit(1)).alias("shared_orders"))
    best = Window.partitionBy("code").orderBy(F.desc("shared_orders"), "companion_code")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    companion = orders.select(F.col("code").alias("companion_code"), F.col("orders").alias("_companion_orders"))
    total = baskets.agg(F.count_distinct("order").alias("_all_orders"))
    share = F.col("shared_orders") / F.col("orders")
    return ranked.join(orders, "code").join(companion, "companion_code").join(total).select(
        F.col("code").alias("product_code"), "rank", "companion_code", "shared_orders", share.alias("share"),
        (share / (F.col("_companion_orders") / F.col("_all_orders"))).alias("lift"),
    )


def product_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross profit and margin per product code and order year, at the cost valid on each order date.

    The cost is that of the version with the latest start up to the order date; a cost of 0 stands for
    an unknown one. ``costed_sales`` are the sales of lines with a known cost, and profit and margin refer to them.
    Lines are added up per product and day before they meet the versions.
    """
    priced = F.col("sls_sales").isNotNull()
    daily = sales.groupBy(F.col("sls_prd_key").alias("product_code"), F.col("sls_order_dt").alias("_day")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("_sales"), F.coalesce(F.sum(F.when(priced, F.col("sls_quantity").cast("bigint"))), F.lit(0)).alias("_units")
    )
    version = F.struct(F.col("prd_start_dt").alias("start"), "prd_id", F.col("prd_cost").cast("bigint").alias("cost"))
    versions = products.groupBy(F.col("prd_key").alias("_code")).agg(F.collect_list(version).alias("_versions"))
    valid = F.array_max(F.filter("_versions", lambda v: v["start"] <= F.col("_day")))
    costed = daily.join(versions, F.col("product_code") == F.col("_code"), "left").withColumn("_cost", F.nullif(valid["cost"], F.lit(0)))
    known = F.col("_cost").isNotNull()
    totals = costed.groupBy("product_code", F.year("_day").alias("order_year")).agg(
        F.sum("_sales").cast("bigint").alias("total_sales"),
        F.sum(F.when(known, F.col("_sales")).otherwise(0)).cast("bigint").alias("costed_sales"),
        F.sum(F.when(known, F.col("_units") * F.col("_cost")).otherwise(0)).cast("bigint").alias("total_cost"),
    )
    profit = F.col("costed_sales") - F.col("total_cost")
    return totals.select("*", profit.alias("gross_profit"), (profit / F.nullif("costed_sales", F.lit(0))).alias("margin"))


def forecast_category_sales(fact: DataFrame, products: DataFrame, first_year: int, years: int = 2, history: int = 3) -> DataFrame:
    """Monthly sales of each category for ``years`` calendar years from ``first_year``, each from the years before it.

    A category is expected to sell as much as in the year before, spread over the months as in the mean of its last
    ``history`` years and of an even spread; the mean takes out chance peaks that last year's months alone would repeat.
    Returns category, order_month, forecast_sales and actual_sales, which is NULL for the last year, the one to come.
    Categories without a dated line before ``first_year`` are left out.
    """
    named = star_join(fact.where(F.col("order_date").isNotNull()), products, "product_key", ["category"])
    monthly = named.groupBy("category", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales"))
    # A few numbers per category from here on.
    by_month = F.map_from_entries(F.collect_list(F.struct(F.col("year") * 12 + F.col("month") - 1, "sales")))
    series = monthly.groupBy("category").agg(by_month.alias("_sales"), F.min("year").alias("_since")).where(F.col("_since") < first_year)
    months = F.sequence(F.lit(first_year * 12), F.lit((first_year + years) * 12 - 1))
    rows = series.withColumn("_month", F.explode(months)).withColumn("_year", F.floor(F.col("_month") / 12).cast("int"))

    def sold(month):
        return F.coalesce(F.try_element_at("_sales", month.cast("int")), F.lit(0))

    def year_total(year):
        return sum((sold(year * 12 + m) for m in range(12)), F.lit(0))

    past = [F.col("_year") - back for back in range(1, history + 1)]
    seasonal = [F.when(year_total(year) > 0, sold(F.col("_month") - 12 * back) / year_total(year)) for back, year in enumerate(past, 1)]
    known = sum((F.when(s.isNotNull(), 1).otherwise(0) for s in seasonal), F.lit(0))
    spread = (sum((F.coalesce(s, F.lit(0.0)) for s in seasonal), F.lit(0.0)) + F.lit(1 / 12)) / (known + 1)
    month_start = F.make_date("_year", F.col("_month") % 12 + 1, F.lit(1))
    return rows.select(
        "category", month_start.alias("order_month"), F.greatest(F.lit(0.0), year_total(past[0]) * spread).alias("forecast_sales"),
        F.when(F.col("_year") < first_year + years - 1, sold(F.col("_month"))).cast("bigint").alias("actual_sales"),
    )


def _quarter(day: dt.date) -> int:
    return day.year * 4 + (day.month - 1) // 3


def likely_buyers(sales: DataFrame, coming: dt.date, past: int = 1, learnt_from: int = 4) -> DataFrame:
    """Chance of each known customer to order in the quarter that starts on ``coming`` and in ``past`` quarters before it.

    Customers are alike if they ordered in as many of the last four quarters, and in as many quarters overall. The chance is
    the share of like customers who ordered, over the ``learnt_from`` quarters before; few of them count less than the share of all.
    Returns customer_id, quarter_start, probability and ordered, which is NULL for the coming quarter. A customer is known from
    the first dated order line on.
    """
    last = _quarter(coming)
    quarter = (F.year("sls_order_dt") * 4 + F.quarter("sls_order_dt") - 1).alias("quarter")
    active = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull()).select(F.col("sls_cust_id").alias("customer_id"), quarter).distinct()
    history = active.groupBy("customer_id").agg(F.collect_list("quarter").alias("_quarters"))
    seen = history.withColumn("quarter", F.explode(F.sequence(F.lit(last - past - learnt_from), F.lit(last))))
    before = F.filter("_quarters", lambda q: q < F.col("quarter"))
    rows = seen.where(F.size(before) > 0).select(
        "customer_id", "quarter", F.array_contains("_quarters", F.col("quarter")).alias("ordered"),
        F.size(F.filter(before, lambda q: q >= F.col("quarter") - 4)).alias("recent"), F.least(F.size(before), F.lit(12)).alias("overall"),
    )
    counts = rows.groupBy("quarter", "recent", "overall").agg(F.count(F.lit(1)).alias("_n"), F.count_if("ordered").alias("_buyers"))
    lessons = counts.where(F.col("quarter") < last).withColumn("_for", F.explode(F.sequence(F.col("quarter") + 1, F.col("quarter") + learnt_from)))
    everyone = lessons.groupBy(F.col("_for").alias("_when")).agg((F.sum("_buyers") / F.sum("_n")).alias("_base"))
    alike = lessons.groupBy("_for", F.col("recent").alias("_recent"), F.col("overall").alias("_overall")).agg(F.sum("_n").alias("_n"), F.sum("_buyers").alias("_buyers"))
    asked = rows.where(F.col("quarter") >= last - past).join(everyone, F.col("quarter") == F.col("_when"), "left")
    asked = asked.join(alike, (F.col("quarter") == F.col("_for")) & (F.col("recent") == F.col("_recent")) & (F.col("overall") == F.col("_overall")), "left")
    base, weight = F.coalesce("_base", F.lit(0.5)), 20
    chance = (F.coalesce("_buyers", F.lit(0)) + weight * base) / (F.coalesce("_n", F.lit(0)) + weight)
    start = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1))
    return asked.select("customer_id", start.alias("quarter_start"), chance.alias("probability"), F.when(F.col("quarter") < last, F.col("ordered")).alias("ordered"))
