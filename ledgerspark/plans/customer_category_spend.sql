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
cs AS (
  SELECT customer_id, category_id, CAST(COALESCE(sum(line_total), 0) AS DECIMAL(38,4)) AS spend,
         count(DISTINCT order_id) AS orders
  FROM lc WHERE customer_id IS NOT NULL GROUP BY customer_id, category_id
)
SELECT customer_id, category_id, spend, orders,
       CASE WHEN sum(spend) OVER (PARTITION BY customer_id) = 0 THEN NULL
            ELSE CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY customer_id) AS DOUBLE) END AS share
FROM cs
