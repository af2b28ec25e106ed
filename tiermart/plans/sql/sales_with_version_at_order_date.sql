SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, p.prd_id, p.cat_id, p.prd_cost, p.prd_line
FROM silver_sales s
LEFT JOIN silver_products p
  ON p.prd_key = s.sls_prd_key
 AND s.sls_order_dt >= p.prd_start_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
