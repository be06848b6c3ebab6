WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
po AS (
  SELECT order_id, count(*) AS lines, sum(quantity) AS units, sum(unit_price * quantity) AS total
  FROM order_lines GROUP BY order_id
),
ot AS (
  SELECT o.*, CAST(COALESCE(po.total, 0) AS DECIMAL(38,4)) AS order_total
  FROM o LEFT JOIN po ON po.order_id = o.order_id
),
cos AS (
  SELECT ot.customer_id, max(c.company_name) AS company_name, count(*) AS orders,
         CAST(COALESCE(sum(ot.order_total), 0) AS DECIMAL(38,4)) AS spend,
         min(ot.order_date) AS first_order, max(ot.order_date) AS last_order
  FROM ot LEFT JOIN customers c ON c.customer_id = ot.customer_id
  WHERE ot.customer_id IS NOT NULL GROUP BY ot.customer_id
)
SELECT * FROM cos
