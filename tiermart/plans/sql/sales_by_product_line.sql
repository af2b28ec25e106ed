SELECT p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_line ORDER BY total_revenue DESC NULLS LAST, p.product_line ASC NULLS FIRST
