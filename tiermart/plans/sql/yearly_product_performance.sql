SELECT
    CAST(order_year AS INTEGER) AS order_year,
    product_name,
    current_sales,
    CAST(avg_sales AS BIGINT) AS avg_sales,
    CAST(current_sales - avg_sales AS BIGINT) AS diff_avg,
    CASE WHEN current_sales > avg_sales THEN 'Above Avg' WHEN current_sales < avg_sales THEN 'Below Avg' ELSE 'Avg' END
        AS avg_change,
    py_sales,
    current_sales - py_sales AS diff_py,
    CASE WHEN current_sales > py_sales THEN 'Increase' WHEN current_sales < py_sales THEN 'Decrease'
         WHEN py_sales IS NOT NULL THEN 'No Change' END AS py_change
FROM (
    SELECT *,
           sum(current_sales) OVER (PARTITION BY product_name) // count(current_sales) OVER (PARTITION BY product_name)
               AS avg_sales,
           CASE WHEN lag(order_year) OVER (PARTITION BY product_name ORDER BY order_year) = order_year - 1
                THEN lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) END AS py_sales
    FROM (
        SELECT year(f.order_date) AS order_year, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
        FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
        WHERE f.order_date IS NOT NULL
        GROUP BY 1, 2
    )
)
