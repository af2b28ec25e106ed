SELECT
    f.customer_key, c.customer_number, c.first_name, c.last_name,
    CAST(year(DATE ':as_of') - year(c.birthdate) AS INTEGER) AS age,
    count(DISTINCT f.order_number) AS total_orders,
    CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
    CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT f.product_key) AS total_products,
    min(f.order_date) AS first_order_date,
    max(f.order_date) AS last_order_date,
    CAST(date_diff('month', min(f.order_date), max(f.order_date)) AS INTEGER) AS lifespan_months
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY f.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate
