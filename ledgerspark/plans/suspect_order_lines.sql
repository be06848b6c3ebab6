WITH l AS (
  SELECT *, CAST(unit_price * quantity AS DECIMAL(30,4)) AS line_total FROM order_lines
  WHERE product_id IS NOT NULL AND unit_price * quantity IS NOT NULL
),
placed AS (
  SELECT product_id, line_total,
         row_number() OVER (PARTITION BY product_id ORDER BY line_total) AS place,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM l
),
q AS (
  SELECT product_id,
         min(CASE WHEN place = (n + 3) // 4 THEN line_total END) AS q1,
         min(CASE WHEN place = (3 * n + 3) // 4 THEN line_total END) AS q3
  FROM placed GROUP BY product_id
)
SELECT l.order_id, l.product_id, l.unit_price, l.quantity, l.discount, l.line_total,
       CAST(q1 - 3 * (q3 - q1) AS DECIMAL(38,4)) AS low, CAST(q3 + 3 * (q3 - q1) AS DECIMAL(38,4)) AS high
FROM l JOIN q ON q.product_id = l.product_id
WHERE l.line_total < q1 - 3 * (q3 - q1) OR l.line_total > q3 + 3 * (q3 - q1)
