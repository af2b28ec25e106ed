SELECT check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 1 AS pos, 'dim_customers: duplicate customer_key' AS check_name, (
        SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL
                              GROUP BY customer_key HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 2, 'dim_products: duplicate product_key', (
        SELECT count(*) FROM (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL
                              GROUP BY product_key HAVING count(*) > 1))
    UNION ALL SELECT 3, 'fact_sales: orphaned customer/product key', (
        SELECT count(*) FROM fact_sales f
        WHERE f.product_key IS NULL OR f.customer_key IS NULL
           OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
           OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key))
) ORDER BY pos
