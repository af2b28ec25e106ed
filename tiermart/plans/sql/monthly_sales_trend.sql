SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales,
    count(DISTINCT customer_key) AS total_customers,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT order_number) AS total_orders
FROM fact_sales GROUP BY 1 ORDER BY order_month ASC NULLS FIRST
