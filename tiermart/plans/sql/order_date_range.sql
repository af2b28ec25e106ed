SELECT
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS order_range_months
FROM fact_sales
