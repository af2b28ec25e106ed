SELECT check_name, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 1 AS pos, 'crm_cust_info: null/duplicate cst_id' AS check_name, (
        SELECT count(*) FROM (SELECT cst_id FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL)
    ) AS violations
    UNION ALL SELECT 2, 'crm_cust_info: unwanted spaces in cst_key',
        (SELECT count(*) FROM silver_customers WHERE cst_key <> trim(cst_key, ' '))
    UNION ALL SELECT 3, 'crm_prd_info: null/duplicate prd_id', (
        SELECT count(*) FROM (SELECT prd_id FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL))
    UNION ALL SELECT 4, 'crm_prd_info: unwanted spaces in prd_nm',
        (SELECT count(*) FROM silver_products WHERE prd_nm <> trim(prd_nm, ' '))
    UNION ALL SELECT 5, 'crm_prd_info: null/negative prd_cost',
        (SELECT count(*) FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL)
    UNION ALL SELECT 6, 'crm_prd_info: prd_end_dt before prd_start_dt',
        (SELECT count(*) FROM silver_products WHERE prd_end_dt < prd_start_dt)
    UNION ALL SELECT 7, 'crm_sales_details: order date after ship/due date',
        (SELECT count(*) FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
    UNION ALL SELECT 8, 'crm_sales_details: sales != quantity * price', (
        SELECT count(*) FROM silver_sales
        WHERE sls_sales <> sls_quantity * sls_price
           OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
           OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0)
    UNION ALL SELECT 9, 'erp_cust_az12: birthdate out of range', (
        SELECT count(DISTINCT bdate) FROM silver_demographics
        WHERE bdate < DATE '1900-01-01' OR bdate > DATE ':as_of')
    UNION ALL SELECT 10, 'erp_px_cat_g1v2: unwanted spaces', (
        SELECT count(*) FROM silver_categories
        WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' '))
) ORDER BY pos
