"""Reports over the star schema: profiles, key figures, rankings and trends.

Reports take gold DataFrames. Facts are first reduced on the surrogate key
where the measure allows it, and dimension attributes are attached by a
left join on the surrogate key, so an unmatched fact row falls into a group
whose attributes are NULL. NULL is always a group of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiermart.functions import calendar_months_between, calendar_years_between
from tiermart.operators import count_distinct_by, deal_out, materialize, measure_by, rank_within, star_join, top_k


def _int_mean(col: str) -> Column:
    """Mean of the non-NULL values truncated toward zero, as 64-bit integer."""
    return F.call_function("div", F.sum(col), F.nullif(F.count(col), F.lit(0)))


def _mean(col: str, integer_math: bool) -> Column:
    """Truncated integer mean, or the exact mean as a double."""
    return _int_mean(col) if integer_math else F.avg(col)


def _distinct_orders(name: str = "total_orders") -> Column:
    return F.count_distinct("order_number").alias(name)


# ---- dimension profiles -------------------------------------------------


def distinct_categories(products: DataFrame) -> DataFrame:
    """Distinct product categories, NULL included."""
    return products.select("category").distinct()


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Distinct customer countries; ``n/a`` and NULL are separate values."""
    return customers.select("country").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name), sorted, NULLs first."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def product_counts(products: DataFrame) -> DataFrame:
    """Products with a name, and distinct names."""
    return products.agg(
        F.count("product_name").alias("total_products"),
        F.count_distinct("product_name").alias("distinct_products"),
    )


def customer_age_range(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Oldest and youngest birth dates and their ages in calendar years at ``as_of``."""
    lo, hi = F.min("birthdate"), F.max("birthdate")
    year = F.lit(as_of)
    return customers.agg(
        lo.alias("oldest_birthdate"),
        calendar_years_between(lo, year).cast("int").alias("oldest_age"),
        hi.alias("youngest_birthdate"),
        calendar_years_between(hi, year).cast("int").alias("youngest_age"),
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    return measure_by(customers, ["country"], [F.count(F.lit(1)).alias("total_customers")], "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return measure_by(customers, ["gender"], [F.count(F.lit(1)).alias("total_customers")], "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    return measure_by(products, ["category"], [F.count(F.lit(1)).alias("total_products")], "total_products")


def avg_cost_by_category(products: DataFrame, integer_math: bool = True) -> DataFrame:
    """Mean cost per category (truncated unless ``integer_math`` is false); costs of 0 count."""
    return measure_by(products, ["category"], [_mean("cost", integer_math).alias("avg_costs")], "avg_costs")


def customer_count(customers: DataFrame) -> DataFrame:
    """Rows of the customer dimension."""
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


# ---- fact profiles -------------------------------------------------------


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order dates and the calendar months between them."""
    lo, hi = F.min("order_date"), F.max("order_date")
    return fact.agg(
        lo.alias("first_order_date"),
        hi.alias("last_order_date"),
        calendar_months_between(lo, hi).cast("int").alias("order_range_months"),
    )


def order_counts(fact: DataFrame) -> DataFrame:
    """Order lines (each multiplied line counts) and distinct orders."""
    return fact.agg(F.count("order_number").alias("order_lines"), _distinct_orders())


def approx_order_counts(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct orders."""
    return fact.agg(
        F.count("order_number").alias("order_lines"),
        F.approx_count_distinct("order_number", rsd).alias("approx_total_orders"),
    )


def total_quantity(fact: DataFrame) -> DataFrame:
    """Units sold over all fact rows."""
    return fact.agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def avg_price(fact: DataFrame, integer_math: bool = True) -> DataFrame:
    """Unweighted mean line price (truncated unless ``integer_math`` is false)."""
    return fact.agg(_mean("price", integer_math).alias("avg_price"))


def ordering_customer_count(fact: DataFrame) -> DataFrame:
    """Distinct customers that appear in the fact."""
    return fact.agg(F.count_distinct("customer_key").alias("total_customers"))


def key_metrics(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Six headline figures as ``(measure_name, measure_value)`` rows, in a fixed order.

    One aggregation pass per table; the single-row results are unpivoted
    and stacked.
    """
    f = fact.agg(
        F.sum("sales_amount").cast("bigint").alias("Total Sales"),
        F.sum("quantity").cast("bigint").alias("Total Quantity"),
        _int_mean("price").cast("bigint").alias("Average Price"),
        F.count_distinct("order_number").cast("bigint").alias("Total Nr. Orders"),
    )
    p = products.agg(F.count("product_name").cast("bigint").alias("Total Nr. Products"))
    c = customers.agg(F.count(F.lit(1)).cast("bigint").alias("Total Nr. Customers"))
    parts = [
        df.unpivot([], [F.col(f"`{n}`") for n in df.columns], "measure_name", "measure_value") for df in (f, p, c)
    ]
    names = [n for df in (f, p, c) for n in df.columns]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    position = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("measure_name"))
    return stacked.orderBy(position).select("measure_name", "measure_value")


def sales_amount_quantiles(
    fact: DataFrame, levels: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of line amounts (rank error about ``1 / accuracy``)."""
    q = fact.agg(F.percentile_approx("sales_amount", list(levels), accuracy).alias("_q"))
    lv = F.array(*[F.lit(float(x)) for x in levels])
    return (
        q.where(F.col("_q").isNotNull())
        .select(F.arrays_zip(lv.alias("level"), F.col("_q").alias("sales_amount")).alias("_z"))
        .select(F.explode("_z").alias("_r"))
        .select(F.col("_r.level").alias("level"), F.col("_r.sales_amount").cast("bigint").alias("sales_amount"))
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Sales, customers, units and orders per calendar month of order date."""
    per_month = count_distinct_by(
        fact.withColumn("order_month", F.trunc("order_date", "month")),
        "order_month",
        {"total_orders": "order_number", "total_customers": "customer_key"},
        {"total_sales": (F.sum, "sales_amount"), "total_quantity": (F.sum, "quantity")},
    )
    return per_month.select("order_month", "total_sales", "total_customers", "total_quantity", "total_orders").orderBy(
        F.col("order_month").asc_nulls_first()
    )


# ---- fact by dimension ----------------------------------------------------


def _by_product(fact: DataFrame, products: DataFrame, columns: list[str]) -> DataFrame:
    return star_join(fact, products, "product_key", columns)


def _by_customer(fact: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    return star_join(fact, customers, "customer_key", columns)


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total revenue per product category, highest first.

    Revenue is summed per product key first, so only one row per product
    meets the dimension, whatever the size of the fact.
    """
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("_rev"))
    joined = _by_product(per_key, products, ["category"])
    return measure_by(joined, ["category"], [F.sum("_rev").alias("total_revenue")], "total_revenue")


def category_revenue_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and its percentage of all revenue.

    The grand total is a window over the per-category rows, one row per
    category, never over the fact.
    """
    per = revenue_by_category(fact, products)
    total = F.sum("total_revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.col("total_revenue") * 100.0 / total)
    return per.select("category", "total_revenue", share.cast("double").alias("share_pct"))


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per customer country, highest first (summed per customer key first)."""
    per_key = fact.groupBy("customer_key").agg(F.sum("quantity").alias("_qty"))
    joined = _by_customer(per_key, customers, ["country"])
    return measure_by(joined, ["country"], [F.sum("_qty").cast("bigint").alias("total_sold_items")], "total_sold_items")


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue per customer with name, highest first.

    Lines are summed per customer key first, then named.
    """
    per_key = fact.groupBy("customer_key").agg(F.sum("sales_amount").alias("total_revenue"))
    named = _by_customer(per_key, customers, ["first_name", "last_name"])
    return named.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def least_active_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders."""
    per_key = count_distinct_by(fact, "customer_key", {"total_orders": "order_number"}, {})
    named = _by_customer(per_key, customers, ["first_name", "last_name"])
    cols = ["customer_key", "first_name", "last_name", "total_orders"]
    return top_k(named.select(*cols), [F.col("total_orders").asc_nulls_first(), F.col("customer_key").asc_nulls_first()], n)


def _revenue_by_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("_rev"))
    named = _by_product(per_key, products, ["product_name"])
    return named.groupBy("product_name").agg(F.sum("_rev").alias("total_revenue"))


def rank_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Product names ranked by revenue (ties take distinct ranks), first ``n`` kept."""
    per_name = _revenue_by_name(fact, products)
    ranked = top_k(per_name, [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()], n)
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
    return ranked.select("product_name", "total_revenue", F.row_number().over(w).alias("rank_products"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue (NULL revenue lowest)."""
    per_name = _revenue_by_name(fact, products)
    return top_k(per_name, [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()], n)


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue (NULL revenue lowest)."""
    per_name = _revenue_by_name(fact, products)
    return top_k(per_name, [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_first()], n)


def top_products_per_category(fact: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` product names with the highest revenue within each category."""
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("_rev"))
    named = _by_product(per_key, products, ["category", "product_name"])
    per_name = named.groupBy("category", "product_name").agg(F.sum("_rev").alias("total_revenue"))
    ranked = rank_within(
        per_name,
        ["category"],
        [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first()],
        n,
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_name", "total_revenue")


def sales_by_product_line(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and orders per product line, highest revenue first."""
    joined = _by_product(fact, products, ["product_line"])
    return measure_by(
        joined,
        ["product_line"],
        [
            F.sum("sales_amount").alias("total_revenue"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            _distinct_orders(),
        ],
        "total_revenue",
    )


def revenue_by_country_and_category(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, units and orders for every (country, category) among fact rows."""
    joined = star_join(_by_product(fact, products, ["category"]), customers, "customer_key", ["country"], spread_by="order_number")
    return joined.groupBy("country", "category").agg(
        F.sum("sales_amount").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _distinct_orders(),
    )


def approx_customers_by_country(fact: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per country (HyperLogLog++)."""
    joined = _by_customer(fact, customers, ["country"])
    return joined.groupBy("country").agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers"))


#: Totals shown for each customer and each product.
PROFILE_TOTALS = {
    "total_sales": (F.sum, "sales_amount"),
    "total_quantity": (F.sum, "quantity"),
    "first_order_date": (F.min, "order_date"),
    "last_order_date": (F.max, "order_date"),
}


def customer_report(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One profile per purchasing customer.

    The fact is reduced per customer key first; names and age are then
    attached from the dimension.
    """
    per = count_distinct_by(
        fact.where(F.col("customer_key").isNotNull()),
        "customer_key",
        {"total_orders": "order_number", "total_products": "product_key"},
        PROFILE_TOTALS,
    )
    named = _by_customer(per, customers, ["customer_number", "first_name", "last_name", "birthdate"])
    return named.select(
        "customer_key",
        "customer_number",
        "first_name",
        "last_name",
        calendar_years_between(F.col("birthdate"), F.lit(as_of)).cast("int").alias("age"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "first_order_date",
        "last_order_date",
        calendar_months_between(F.col("first_order_date"), F.col("last_order_date")).cast("int").alias("lifespan_months"),
    )


def product_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One profile per sold product, reduced per product key before naming."""
    per = count_distinct_by(
        fact.where(F.col("product_key").isNotNull()),
        "product_key",
        {"total_orders": "order_number", "total_customers": "customer_key"},
        PROFILE_TOTALS,
    )
    named = _by_product(per, products, ["product_number", "product_name", "category", "subcategory", "cost"])
    qty = F.nullif(F.col("total_quantity"), F.lit(0))
    return named.select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "total_orders",
        "total_customers",
        "total_sales",
        "total_quantity",
        (F.col("total_sales").cast("double") / qty.cast("double")).alias("avg_selling_price"),
        "first_order_date",
        "last_order_date",
    )


# ---- performance and segments -------------------------------------------


def yearly_product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each product name's revenue per order year against its own average
    year and the year before.

    Facts are reduced to one row per (product key, year) before names are
    attached; the windows then run over one row per (name, year), so a
    product's window holds at most one row per calendar year.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    per_key = dated.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("_rev")
    )
    named = _by_product(per_key, products, ["product_name"])
    yearly = named.groupBy("product_name", "order_year").agg(F.sum("_rev").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    by_year = by_name.orderBy("order_year")
    avg_sales = F.call_function("div", F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name))
    # The last year with sales is the previous year only if none lies between.
    adjoining = F.lag("order_year").over(by_year) == F.col("order_year") - 1
    prev = F.when(adjoining, F.lag("current_sales").over(by_year))
    return yearly.select(
        F.col("order_year").cast("int").alias("order_year"),
        "product_name",
        "current_sales",
        avg_sales.cast("bigint").alias("avg_sales"),
        (F.col("current_sales") - avg_sales).cast("bigint").alias("diff_avg"),
        F.when(F.col("current_sales") > avg_sales, "Above Avg")
        .when(F.col("current_sales") < avg_sales, "Below Avg")
        .otherwise("Avg")
        .alias("avg_change"),
        prev.alias("py_sales"),
        (F.col("current_sales") - prev).alias("diff_py"),
        F.when(F.col("current_sales") > prev, "Increase")
        .when(F.col("current_sales") < prev, "Decrease")
        .when(prev.isNotNull(), "No Change")
        .alias("py_change"),
    )


# Customer segments: at least this many months between first and last order
# makes a customer established; established customers spending more than
# the amount are VIP, the others Regular; everyone else is New.
SEGMENT_MIN_LIFESPAN_MONTHS = 12
SEGMENT_VIP_SPEND = 5000


def _known_buyers(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of known customers, each once, however many records a customer has.

    ``buyers`` are order lines already reduced per ``sls_cust_id``, so a
    customer with a large share of all lines doesn't fill one task. Spark moves the
    join below that reduction if it takes the ids for small enough to broadcast, so
    they are stored to let it see their real size.
    """
    known = materialize(customers.select(F.col("cst_id").alias("_id")))
    return buyers.join(known, F.col("sls_cust_id") == F.col("_id"), "left_semi")


def customer_segments(
    sales: DataFrame,
    customers: DataFrame,
    min_lifespan_months: int = SEGMENT_MIN_LIFESPAN_MONTHS,
    vip_spend: int = SEGMENT_VIP_SPEND,
) -> DataFrame:
    """Purchasing customers counted per segment (VIP, Regular, New), largest first.

    Segments come from each customer's spend and the calendar months
    between first and last order, over the silver order lines and customers.
    """
    spend = sales.groupBy("sls_cust_id").agg(
        F.sum("sls_sales").alias("_spend"),
        calendar_months_between(F.min("sls_order_dt"), F.max("sls_order_dt")).alias("_months"),
    )
    per = _known_buyers(spend, customers)
    established = F.coalesce(F.col("_months") >= min_lifespan_months, F.lit(False))
    segment = (
        F.when(established & F.coalesce(F.col("_spend") > vip_spend, F.lit(False)), "VIP")
        .when(established, "Regular")
        .otherwise("New")
    )
    return measure_by(
        per.select(segment.alias("customer_segment")),
        ["customer_segment"],
        [F.count(F.lit(1)).alias("total_customers")],
        "total_customers",
    )


#: Order systems never promise a delivery later than this.
LAST_DUE_DATE = dt.date(2050, 1, 1)


def order_fulfilment_lead_times(fact: DataFrame) -> DataFrame:
    """Days from order to shipping and to due date per order month.

    One row per month of order date (NULL for lines without one): lines,
    mean and largest days to ship, mean days to due date, and lines
    shipped after their due date. Lines missing a date are left out of the
    measures that need it. So are due dates after :data:`LAST_DUE_DATE`,
    which are typing errors; ``implausible_due_dates`` counts them.
    """
    plausible = F.col("due_date") <= F.lit(LAST_DUE_DATE)
    to_ship = F.datediff("shipping_date", "order_date")
    to_due = F.when(plausible, F.datediff("due_date", "order_date"))
    return (
        fact.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(to_ship).alias("avg_days_to_ship"),
            F.max(to_ship).alias("max_days_to_ship"),
            F.avg(to_due).alias("avg_days_to_due"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
            F.count_if(~plausible).alias("implausible_due_dates"),
        )
        .orderBy(F.col("order_month").asc_nulls_first())
    )


def customer_cohorts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Retention by cohort: customers grouped by the month of their first
    order, and how many of them order in each later month.

    Lines are first reduced to distinct (customer, order month) pairs, so a
    customer's window over its months holds at most one row per month.
    ``months_since_first`` counts calendar month boundaries; month 0 is the
    cohort itself, so its ``retention_pct`` is 100.
    """
    dated_lines = sales.where(F.col("sls_order_dt").isNotNull())
    lines = dated_lines.select("sls_cust_id", F.trunc("sls_order_dt", "month").alias("order_month"))
    ordered = deal_out(lines, "sls_cust_id", "order_month").distinct()
    months = _known_buyers(deal_out(ordered, "sls_cust_id"), customers)
    first = F.min("order_month").over(Window.partitionBy("sls_cust_id"))
    dated = months.select("sls_cust_id", "order_month", first.alias("cohort_month"))
    active = dated.groupBy(
        "cohort_month",
        calendar_months_between(F.col("cohort_month"), F.col("order_month")).cast("int").alias("months_since_first"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month",
        "months_since_first",
        size.alias("cohort_customers"),
        "customers",
        (F.col("customers") * 100.0 / size).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since_first")
