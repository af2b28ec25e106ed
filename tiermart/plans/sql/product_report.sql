SELECT
    f.product_key, p.product_number, p.product_name, p.category, p.subcategory, p.cost,
    count(DISTINCT f.order_number) AS total_orders,
    count(DISTINCT f.customer_key) AS total_customers,
    CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
    CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
    CAST(sum(f.sales_amount) AS DOUBLE) / nullif(CAST(sum(f.quantity) AS DOUBLE), 0) AS avg_selling_price,
    min(f.order_date) AS first_order_date,
    max(f.order_date) AS last_order_date
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.product_key IS NOT NULL
GROUP BY f.product_key, p.product_number, p.product_name, p.category, p.subcategory, p.cost
