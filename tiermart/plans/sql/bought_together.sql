, baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS code FROM crm_sales_details WHERE o IS NOT NULL AND code IS NOT NULL),
sizes AS (SELECT code, count(*) AS orders FROM baskets GROUP BY code),
pairs AS (
    SELECT a.code AS product_code, b.code AS companion_code, count(*) AS shared_orders
    FROM baskets AS a JOIN baskets AS b ON a.o = b.o AND a.code <> b.code GROUP BY ALL
)
SELECT product_code, row_number() OVER (PARTITION BY product_code ORDER BY shared_orders DESC, companion_code)::INTEGER AS rank,
       companion_code, shared_orders, shared_orders / p.orders AS share,
       shared_orders / p.orders / (c.orders / (SELECT count(DISTINCT o) FROM baskets)) AS lift
FROM pairs JOIN sizes AS p ON p.code = product_code JOIN sizes AS c ON c.code = companion_code
QUALIFY rank <= 5
