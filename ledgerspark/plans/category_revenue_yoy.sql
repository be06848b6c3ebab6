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
rcy AS (
  SELECT category_id, category_name, order_year,
         CAST(COALESCE(sum(line_total), 0) AS DECIMAL(38,4)) AS revenue,
         CAST(COALESCE(sum(quantity), 0) AS BIGINT) AS quantity, count(*) AS lines
  FROM lc WHERE order_year IS NOT NULL GROUP BY category_id, category_name, order_year
)
SELECT a.category_id, a.order_year, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST((a.revenue - b.revenue) AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM rcy a LEFT JOIN rcy b ON b.category_id = a.category_id AND b.order_year = a.order_year - 1
