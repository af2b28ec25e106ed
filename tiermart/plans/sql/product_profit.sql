, lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
costs AS (
    SELECT line, nullif(max_by(prd_cost, (prd_start_dt, prd_id)), 0) AS cost
    FROM lines JOIN silver_products ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt GROUP BY line
),
totals AS (
    SELECT sls_prd_key AS product_code, year(sls_order_dt)::INTEGER AS order_year, coalesce(sum(sls_sales), 0)::BIGINT AS total_sales,
           coalesce(sum(sls_sales) FILTER (cost IS NOT NULL), 0)::BIGINT AS costed_sales,
           coalesce(sum(sls_quantity * cost) FILTER (sls_sales IS NOT NULL), 0)::BIGINT AS total_cost
    FROM lines LEFT JOIN costs USING (line) GROUP BY ALL
)
SELECT *, costed_sales - total_cost AS gross_profit, (costed_sales - total_cost) / nullif(costed_sales, 0) AS margin FROM totals
