SELECT 'erp_cust_az12' AS source, cid, count(*) AS row_count FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = d.cid)
GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101', cid, count(*) FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = l.cid)
GROUP BY cid
