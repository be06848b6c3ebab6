WITH v AS (SELECT DISTINCT * FROM sales_orders WHERE order_date IS NOT NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS versions,
       CAST(count(*) FILTER (WHERE updated_at > order_date + INTERVAL 30 DAY) AS BIGINT) AS late,
       CAST(max(floor(epoch(updated_at - order_date) / 86400)) AS INTEGER) AS max_lag_days
FROM v GROUP BY date_trunc('month', order_date)
