-- Silver tables and the gold star schema of one run, as common table
-- expressions over the raw feed tables. The run date is :as_of.
WITH
silver_customers AS (
    SELECT
        cst_id,
        cst_key,
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
            AS cst_marital_status,
        CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
        cst_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
        ) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ) WHERE rn = 1
),
silver_products AS (
    SELECT
        prd_id,
        replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
        substring(prd_key, 7, 1000000) AS prd_key,
        prd_nm,
        prd_cost AS known_cost,
        coalesce(prd_cost, 0) AS prd_cost,
        CASE upper(trim(prd_line, ' '))
            WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring'
            ELSE 'n/a' END AS prd_line,
        CAST(prd_start_dt AS DATE) AS prd_start_dt,
        CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
            PARTITION BY prd_key ORDER BY CAST(prd_start_dt AS DATE) ASC NULLS FIRST, prd_id ASC NULLS FIRST
        ) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
    FROM crm_prd_info
),
silver_sales AS (
    SELECT
        sls_ord_num,
        sls_prd_key,
        sls_cust_id,
        CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
             THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
        CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
             THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
        CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
             THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
        CASE WHEN CAST(sls_sales AS BIGINT) IS NULL OR sls_sales <= 0
                  OR coalesce(CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)), false)
             THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
             ELSE CAST(sls_sales AS BIGINT) END AS sls_sales,
        sls_quantity,
        CASE WHEN sls_price IS NULL OR sls_price <= 0
             THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
             ELSE CAST(sls_price AS BIGINT) END AS sls_price
    FROM crm_sales_details
),
silver_demographics AS (
    SELECT
        CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4, 1000000) ELSE cid END AS cid,
        CASE WHEN bdate <= DATE ':as_of' THEN bdate END AS bdate,
        CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
             WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
             ELSE 'n/a' END AS gen
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT
        replace(cid, '-', '') AS cid,
        CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
             WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
             WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
             ELSE trim(cntry, ' ') END AS cntry
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
customers_conformed AS (
    SELECT
        c.cst_id AS customer_id,
        c.cst_key AS customer_number,
        c.cst_firstname AS first_name,
        c.cst_lastname AS last_name,
        l.cntry AS country,
        c.cst_marital_status AS marital_status,
        coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
        d.bdate AS birthdate,
        c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON d.cid = c.cst_key
    LEFT JOIN silver_locations l ON l.cid = c.cst_key
),
dim_customers AS (
    SELECT
        CAST(row_number() OVER (
            ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
                     last_name ASC NULLS FIRST, country ASC NULLS FIRST, marital_status ASC NULLS FIRST,
                     gender ASC NULLS FIRST, birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST
        ) AS BIGINT) AS customer_key,
        *
    FROM customers_conformed
),
products_conformed AS (
    SELECT
        p.prd_id AS product_id,
        p.prd_key AS product_number,
        p.prd_nm AS product_name,
        p.cat_id AS category_id,
        k.cat AS category,
        k.subcat AS subcategory,
        k.maintenance,
        p.prd_cost AS cost,
        p.prd_line AS product_line,
        p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON k.id = p.cat_id
    WHERE p.prd_end_dt IS NULL
),
dim_products AS (
    SELECT
        CAST(row_number() OVER (
            ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST, product_id ASC NULLS FIRST,
                     product_name ASC NULLS FIRST, category_id ASC NULLS FIRST, category ASC NULLS FIRST,
                     subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, cost ASC NULLS FIRST,
                     product_line ASC NULLS FIRST
        ) AS BIGINT) AS product_key,
        *
    FROM products_conformed
),
fact_sales AS (
    SELECT
        s.sls_ord_num AS order_number,
        p.product_key,
        c.customer_key,
        s.sls_order_dt AS order_date,
        s.sls_ship_dt AS shipping_date,
        s.sls_due_dt AS due_date,
        s.sls_sales AS sales_amount,
        s.sls_quantity AS quantity,
        s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
    LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
)
