SELECT
    prd_id, cat_id, prd_key, prd_nm, prd_start_dt, known_cost AS prd_cost,
    lag(known_cost) OVER w AS previous_cost,
    known_cost - lag(known_cost) OVER w AS cost_change
FROM silver_products
WINDOW w AS (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
