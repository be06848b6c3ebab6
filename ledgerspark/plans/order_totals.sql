WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT o.order_id, o.customer_id, o.order_date,
       CAST(count(l.order_id) AS BIGINT) AS lines,
       CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(sum(l.unit_price * l.quantity), 0) AS DECIMAL(38,4)) AS gross,
       CAST(COALESCE(sum(round(l.unit_price * l.quantity * (1 - CAST(CAST(l.discount AS VARCHAR) AS DECIMAL(12,8))), 4)), 0) AS DECIMAL(38,4)) AS net
FROM o LEFT JOIN order_lines l ON l.order_id = o.order_id
GROUP BY o.order_id, o.customer_id, o.order_date
