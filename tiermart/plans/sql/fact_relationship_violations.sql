SELECT 'customer_key' AS relationship, f.customer_key AS key_value FROM fact_sales f
WHERE f.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
UNION ALL
SELECT 'product_key', f.product_key FROM fact_sales f
WHERE f.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
