SELECT category, CAST(rank AS INTEGER) AS rank, product_name, total_revenue FROM (
    SELECT category, product_name, total_revenue,
           row_number() OVER (PARTITION BY category
                              ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST) AS rank
    FROM (
        SELECT p.category, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
        GROUP BY p.category, p.product_name
    )
) WHERE rank <= 3
