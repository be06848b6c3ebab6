WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
w AS (
  SELECT o.order_id, p.product_id, o.order_date, CAST(sum(l.quantity) AS BIGINT) AS wanted,
         greatest(coalesce(any_value(p.units_in_stock), 0), 0) AS stock
  FROM o
  JOIN order_lines l ON l.order_id = o.order_id
  JOIN products p ON p.product_id = l.product_id
  WHERE o.shipped_date IS NULL
  GROUP BY o.order_id, p.product_id, o.order_date
  HAVING sum(l.quantity) > 0
),
a AS (
  SELECT *, CAST(greatest(0, least(wanted, stock - coalesce(sum(wanted) OVER (
           PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS BIGINT) AS allocated
  FROM w
)
SELECT order_id, product_id, order_date, wanted, allocated, wanted - allocated AS short,
       bool_and(wanted = allocated) OVER (PARTITION BY order_id) AS ready
FROM a
