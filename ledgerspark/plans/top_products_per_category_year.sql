WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
lc AS (
  SELECT l.order_id, o.customer_id, CAST(year(o.order_date) AS INTEGER) AS order_year,
         l.product_id, p.product_name, k.category_id, k.category_name, l.quantity,
         l.unit_price * l.quantity AS line_total
  FROM order_lines l JOIN o ON o.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories k ON k.category_id = p.category_id
),
pr AS (
  SELECT category_id, order_year, product_id, max(product_name) AS product_name,
         CAST(COALESCE(sum(line_total), 0) AS DECIMAL(38,4)) AS revenue
  FROM lc WHERE order_year IS NOT NULL GROUP BY category_id, order_year, product_id
)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY category_id, order_year ORDER BY revenue DESC) AS INTEGER) AS rank FROM pr
) x WHERE rank <= 5
