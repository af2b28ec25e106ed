SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) FILTER (WHERE cst_id IS NULL) AS null_rows
FROM silver_customers
UNION ALL
SELECT 'crm_prd_info', 'prd_id', count(*) FILTER (WHERE prd_id IS NULL) FROM silver_products
