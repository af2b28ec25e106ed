SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_key = f.product_key
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country, p.category
