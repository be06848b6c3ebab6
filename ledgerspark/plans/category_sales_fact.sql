WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
cf AS (
  SELECT l.order_id, o.customer_id, c.company_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
         p.product_id, p.product_name, k.category_id, k.category_name,
         l.unit_price, l.quantity, l.unit_price * l.quantity AS line_total
  FROM order_lines l
  JOIN o ON o.order_id = l.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories k ON k.category_id = p.category_id
)
SELECT * FROM cf
