SELECT customer_segment, count(*) AS total_customers FROM (
    SELECT CASE WHEN coalesce(months >= 12, false) AND coalesce(spend > 5000, false) THEN 'VIP'
                WHEN coalesce(months >= 12, false) THEN 'Regular'
                ELSE 'New' END AS customer_segment
    FROM (
        SELECT sls_cust_id, sum(sls_sales) AS spend,
               date_diff('month', min(sls_order_dt), max(sls_order_dt)) AS months
        FROM silver_sales WHERE sls_cust_id IN (SELECT cst_id FROM silver_customers) GROUP BY sls_cust_id
    )
) GROUP BY customer_segment ORDER BY total_customers DESC, customer_segment ASC
