SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    count(*) AS lines,
    avg(date_diff('day', order_date, shipping_date)) AS avg_days_to_ship,
    CAST(max(date_diff('day', order_date, shipping_date)) AS INTEGER) AS max_days_to_ship,
    avg(date_diff('day', order_date, due_date)) FILTER (WHERE due_date <= DATE '2050-01-01') AS avg_days_to_due,
    count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
    count(*) FILTER (WHERE due_date > DATE '2050-01-01') AS implausible_due_dates
FROM fact_sales
GROUP BY 1
ORDER BY order_month ASC NULLS FIRST
