SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products WHERE product_key IS NOT NULL
GROUP BY product_key HAVING count(*) > 1
