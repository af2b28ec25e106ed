SELECT category, total_revenue,
       CASE WHEN sum(total_revenue) OVER () <> 0
            THEN total_revenue * 100.0 / sum(total_revenue) OVER () END::DOUBLE AS share_pct
FROM (
    SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY p.category
)
