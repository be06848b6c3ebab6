WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
b AS (
  SELECT DISTINCT et.employee_id, r.region_id, r.region_name
  FROM employee_territories et
  JOIN territories t ON t.territory_id = et.territory_id
  JOIN regions r ON r.region_id = t.region_id
)
SELECT b.region_id, b.region_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(COALESCE(sum(l.unit_price * l.quantity), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT o.order_id) AS orders
FROM order_lines l JOIN o ON o.order_id = l.order_id JOIN b ON b.employee_id = o.employee_id
WHERE o.order_date IS NOT NULL
GROUP BY b.region_id, b.region_name, date_trunc('month', o.order_date)
