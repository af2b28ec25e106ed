, layers AS (
    SELECT (SELECT count(*) FROM crm_sales_details) AS bn, (SELECT coalesce(sum(sls_sales), 0) FROM crm_sales_details) AS ba,
           (SELECT count(*) FROM silver_sales) AS sn, (SELECT coalesce(sum(sls_sales), 0) FROM silver_sales) AS sa,
           (SELECT count(*) FROM fact_sales) AS gn, (SELECT coalesce(sum(sales_amount), 0) FROM fact_sales) AS ga,
           (SELECT count(*) FROM crm_sales_details
            WHERE CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity::BIGINT * abs(sls_price)
                       THEN sls_quantity::BIGINT * abs(sls_price) ELSE sls_sales END IS DISTINCT FROM sls_sales) AS repaired
)
SELECT unnest(['bronze', 'repaired', 'silver', 'multiplied', 'gold']) AS step, unnest([bn, repaired, sn, gn - sn, gn])::BIGINT AS order_lines,
       unnest([ba, sa - ba, sa, ga - sa, ga])::BIGINT AS amount
FROM layers
