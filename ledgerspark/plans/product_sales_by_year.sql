WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT l.product_id, max(p.product_name) AS product_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(sum(l.unit_price * l.quantity), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT o.customer_id) AS customers
FROM order_lines l JOIN o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
WHERE l.product_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY l.product_id, year(o.order_date)
