SELECT category, CAST(sum(cost) // count(cost) AS BIGINT) AS avg_costs
FROM dim_products GROUP BY category ORDER BY avg_costs DESC NULLS LAST, category ASC NULLS FIRST
