-- Recomputes every 1 January from all versions written before it.
WITH days AS (
  SELECT CAST(make_date(CAST(y AS BIGINT), 1, 1) AS DATE) AS known_at
  FROM (SELECT unnest(generate_series(min(year(updated_at)) + 1, max(year(updated_at)) + 1)) AS y
        FROM sales_orders)
),
known AS (
  SELECT d.known_at, o.order_id, o.employee_id, o.order_date
  FROM days d JOIN sales_orders o ON o.updated_at < d.known_at
  QUALIFY row_number() OVER (PARTITION BY d.known_at, o.order_id ORDER BY o.updated_at DESC) = 1
),
bridge AS (
  SELECT DISTINCT et.employee_id, r.region_id
  FROM employee_territories et
  JOIN territories t ON t.territory_id = et.territory_id
  JOIN regions r ON r.region_id = t.region_id
),
totals AS (
  SELECT order_id, sum(unit_price * quantity) AS order_total FROM order_lines GROUP BY order_id
),
revenue AS (
  SELECT b.region_id, CAST(year(k.order_date) AS INTEGER) AS order_year, k.known_at,
         count(*) AS orders, CAST(COALESCE(sum(t.order_total), 0) AS DECIMAL(38,4)) AS revenue
  FROM known k
  JOIN bridge b ON b.employee_id = k.employee_id
  LEFT JOIN totals t ON t.order_id = k.order_id
  WHERE k.order_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT n.region_id, n.order_year, n.known_at, n.orders, n.revenue,
       CAST(n.revenue - COALESCE(p.revenue, 0) AS DECIMAL(38,4)) AS change
FROM revenue n
LEFT JOIN revenue p
  ON p.region_id = n.region_id AND p.order_year = n.order_year
 AND year(p.known_at) = year(n.known_at) - 1
