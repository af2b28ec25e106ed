SELECT
    EXISTS (SELECT 1 FROM silver_demographics d WHERE d.cid = c.cst_key) AS has_demographics,
    EXISTS (SELECT 1 FROM silver_locations l WHERE l.cid = c.cst_key) AS has_location,
    count(*) AS customers
FROM silver_customers c
GROUP BY 1, 2
