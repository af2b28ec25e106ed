SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
        AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date AS valid_from,
    CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - INTERVAL 1 DAY AS DATE)
        AS valid_to,
    lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                 cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
) WHERE rn = 1
