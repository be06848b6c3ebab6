-- Meets every order with every month.
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
months AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('month', order_date)), max(date_trunc('month', order_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM o
),
totals AS (
  SELECT order_id, sum(unit_price * quantity) AS order_total FROM order_lines GROUP BY order_id
)
SELECT m.month, count(o.order_id) AS open_orders,
       count(CASE WHEN o.required_date < m.month + INTERVAL 1 MONTH THEN 1 END) AS overdue,
       CAST(COALESCE(sum(t.order_total), 0) AS DECIMAL(38,4)) AS open_value
FROM months m
LEFT JOIN o ON o.order_date < m.month + INTERVAL 1 MONTH
           AND (o.shipped_date IS NULL OR o.shipped_date >= m.month + INTERVAL 1 MONTH)
LEFT JOIN totals t ON t.order_id = o.order_id
GROUP BY m.month
