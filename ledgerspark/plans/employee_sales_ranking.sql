WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
b AS (
  SELECT DISTINCT et.employee_id, r.region_id, r.region_name
  FROM employee_territories et
  JOIN territories t ON t.territory_id = et.territory_id
  JOIN regions r ON r.region_id = t.region_id
),
po AS (
  SELECT order_id, count(*) AS lines, sum(quantity) AS units, sum(unit_price * quantity) AS total
  FROM order_lines GROUP BY order_id
),
ot AS (
  SELECT o.*, CAST(COALESCE(po.total, 0) AS DECIMAL(38,4)) AS order_total
  FROM o LEFT JOIN po ON po.order_id = o.order_id
),
er AS (
  SELECT b.region_id, CAST(year(ot.order_date) AS INTEGER) AS order_year, ot.employee_id,
         CAST(COALESCE(sum(ot.order_total), 0) AS DECIMAL(38,4)) AS revenue
  FROM ot JOIN b ON b.employee_id = ot.employee_id
  WHERE ot.employee_id IS NOT NULL AND ot.order_date IS NOT NULL
  GROUP BY b.region_id, year(ot.order_date), ot.employee_id
)
SELECT *, CAST(rank() OVER (PARTITION BY region_id, order_year ORDER BY revenue DESC) AS INTEGER) AS rank FROM er
