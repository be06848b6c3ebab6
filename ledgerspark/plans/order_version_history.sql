WITH v AS (SELECT DISTINCT * FROM sales_orders)
SELECT order_id, updated_at,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS INTEGER) AS version,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) IS NULL AS is_current,
       customer_id, shipped_date, freight
FROM v
