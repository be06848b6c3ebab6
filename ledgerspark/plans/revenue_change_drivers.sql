WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
s AS (
  SELECT k.category_id, k.category_name, p.product_id, CAST(year(o.order_date) AS INTEGER) AS y,
         sum(l.unit_price * l.quantity) AS revenue, CAST(sum(l.quantity) AS HUGEINT) AS units
  FROM order_lines l
  JOIN o ON o.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories k ON k.category_id = p.category_id
  WHERE o.order_date IS NOT NULL AND l.unit_price IS NOT NULL AND l.quantity IS NOT NULL
  GROUP BY ALL
),
years AS (
  SELECT DISTINCT a.category_id, a.category_name, a.y
  FROM s a JOIN s b ON b.category_id = a.category_id AND b.y = a.y - 1
),
pairs AS (
  SELECT t.category_id, t.category_name, t.y, p.product_id,
         coalesce(n.revenue, 0) AS r1, coalesce(b.revenue, 0) AS r0,
         coalesce(n.units, 0) AS u1, coalesce(b.units, 0) AS u0
  FROM years t
  JOIN products p ON p.category_id = t.category_id
  LEFT JOIN s n ON n.product_id = p.product_id AND n.y = t.y
  LEFT JOIN s b ON b.product_id = p.product_id AND b.y = t.y - 1
),
v AS (
  SELECT *, CASE WHEN u1 > 0 AND u0 > 0 THEN
           CAST(sign(r0) * ((2 * CAST(abs(r0) * 10000 AS HUGEINT) * u1 + u0) // (2 * u0)) AS DECIMAL(30, 0))
           * CAST(0.0001 AS DECIMAL(4, 4)) END AS at_old_prices
  FROM pairs
)
SELECT category_id, category_name, y AS order_year, sum(r1 - r0) AS change,
       coalesce(sum(r1 - at_old_prices), 0) AS price_effect,
       coalesce(sum(at_old_prices - r0), 0) AS volume_effect,
       coalesce(sum(CASE WHEN u1 > 0 AND u0 <= 0 THEN r1 - r0 END), 0) AS new_products,
       coalesce(sum(CASE WHEN u1 <= 0 THEN r1 - r0 END), 0) AS lost_products
FROM v GROUP BY ALL
