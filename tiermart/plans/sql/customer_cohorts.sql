SELECT
    cohort_month,
    months_since_first,
    max(CASE WHEN months_since_first = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_customers,
    customers,
    customers * 100.0 / max(CASE WHEN months_since_first = 0 THEN customers END) OVER (PARTITION BY cohort_month)
        AS retention_pct
FROM (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since_first,
           count(*) AS customers
    FROM (
        SELECT sls_cust_id, order_month, min(order_month) OVER (PARTITION BY sls_cust_id) AS cohort_month
        FROM (
            SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month
            FROM silver_sales WHERE sls_cust_id IN (SELECT cst_id FROM silver_customers) AND sls_order_dt IS NOT NULL
        )
    )
    GROUP BY 1, 2
)
ORDER BY cohort_month, months_since_first
