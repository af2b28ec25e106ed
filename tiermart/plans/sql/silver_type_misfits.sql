SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, 'int' AS declared_type, count(*) FILTER (cst_id NOT BETWEEN -2147483648 AND 2147483647) AS misfits FROM silver_customers
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cst_key) > 50) AS misfits FROM silver_customers
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cst_firstname) > 50) AS misfits FROM silver_customers
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cst_lastname) > 50) AS misfits FROM silver_customers
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cst_marital_status) > 50) AS misfits FROM silver_customers
UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cst_gndr) > 50) AS misfits FROM silver_customers
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, 'int' AS declared_type, count(*) FILTER (prd_id NOT BETWEEN -2147483648 AND 2147483647) AS misfits FROM silver_products
UNION ALL SELECT 'crm_prd_info' AS table_name, 'cat_id' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cat_id) > 50) AS misfits FROM silver_products
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(prd_key) > 50) AS misfits FROM silver_products
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(prd_nm) > 50) AS misfits FROM silver_products
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, 'int' AS declared_type, count(*) FILTER (prd_cost NOT BETWEEN -2147483648 AND 2147483647) AS misfits FROM silver_products
UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(prd_line) > 50) AS misfits FROM silver_products
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(sls_ord_num) > 50) AS misfits FROM silver_sales
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(sls_prd_key) > 50) AS misfits FROM silver_sales
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, 'int' AS declared_type, count(*) FILTER (sls_cust_id NOT BETWEEN -2147483648 AND 2147483647) AS misfits FROM silver_sales
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, 'int' AS declared_type, count(*) FILTER (sls_sales NOT BETWEEN -2147483648 AND 2147483647) AS misfits FROM silver_sales
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, 'int' AS declared_type, count(*) FILTER (sls_quantity NOT BETWEEN -2147483648 AND 2147483647) AS misfits FROM silver_sales
UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, 'int' AS declared_type, count(*) FILTER (sls_price NOT BETWEEN -2147483648 AND 2147483647) AS misfits FROM silver_sales
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cid) > 50) AS misfits FROM silver_demographics
UNION ALL SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(gen) > 50) AS misfits FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cid) > 50) AS misfits FROM silver_locations
UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cntry) > 50) AS misfits FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(id) > 50) AS misfits FROM silver_categories
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(cat) > 50) AS misfits FROM silver_categories
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(subcat) > 50) AS misfits FROM silver_categories
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, 'nvarchar(50)' AS declared_type, count(*) FILTER (length(maintenance) > 50) AS misfits FROM silver_categories
