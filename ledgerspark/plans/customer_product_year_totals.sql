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
f AS (
  SELECT o.order_id, o.customer_id AS order_customer_id, c.customer_id, c.company_name,
         CAST(year(o.order_date) AS INTEGER) AS order_year, p.product_id, p.product_name,
         l.unit_price, l.quantity, l.unit_price * l.quantity AS line_total,
         b.region_id, b.region_name
  FROM o
  LEFT JOIN order_lines l ON l.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN b ON b.employee_id = o.employee_id
),
pt AS (
  SELECT customer_id, max(company_name) AS company_name, region_id, region_name, order_year,
         product_id, max(product_name) AS product_name,
         CAST(COALESCE(sum(line_total), 0) AS DECIMAL(38,4)) AS spend
  FROM f
  WHERE customer_id IS NOT NULL AND region_id IS NOT NULL AND order_year IS NOT NULL
    AND product_id IS NOT NULL
  GROUP BY customer_id, region_id, region_name, order_year, product_id
)
SELECT customer_id, company_name, region_id, region_name, order_year, product_id, product_name, spend FROM pt
