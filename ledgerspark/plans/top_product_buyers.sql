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
),
tl AS (
  SELECT DISTINCT category_id, category_name, order_year, product_id, product_name,
         line_total AS top_total
  FROM (SELECT *, max(line_total) OVER (PARTITION BY category_id, order_year) AS mx
        FROM cf WHERE order_year IS NOT NULL AND line_total IS NOT NULL) x
  WHERE line_total = mx
),
tb AS (
  SELECT DISTINCT cf.category_id, cf.category_name, cf.order_year, cf.product_id,
         cf.product_name, cf.company_name, cf.line_total
  FROM cf
  WHERE EXISTS (SELECT 1 FROM tl WHERE tl.category_id = cf.category_id
                AND tl.order_year = cf.order_year AND tl.product_id = cf.product_id)
)
SELECT * FROM tb
