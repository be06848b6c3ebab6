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
)
SELECT customer_id, order_id, order_date, order_total,
       CAST(sum(order_total) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_spend
FROM ot WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
