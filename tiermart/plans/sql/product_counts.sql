SELECT count(product_name) AS total_products, count(DISTINCT product_name) AS distinct_products FROM dim_products
