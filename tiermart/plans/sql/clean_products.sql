SELECT * EXCLUDE (known_cost) FROM silver_products
