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
),
ch AS (
  SELECT * FROM pt
  QUALIFY row_number() OVER (PARTITION BY customer_id, region_id
                             ORDER BY spend, order_year, product_id) = 1
),
ly AS (
  SELECT pt.customer_id, pt.region_id, pt.order_year, pt.product_id, pt.product_name, pt.spend
  FROM pt JOIN ch
    ON pt.customer_id = ch.customer_id AND pt.region_id = ch.region_id
   AND pt.spend = ch.spend AND pt.product_name IS NOT DISTINCT FROM ch.product_name
),
lb AS (
  SELECT ch.customer_id, ch.company_name, ch.region_name, ch.product_id, ch.product_name,
         ch.spend, ch.order_year AS first_year,
         (SELECT list(ly.order_year ORDER BY ly.order_year) FROM ly
           WHERE ly.customer_id = ch.customer_id AND ly.region_id = ch.region_id) AS years
  FROM ch
)
,
holders AS (
  SELECT company_name, count(DISTINCT customer_id) AS n
  FROM lb WHERE company_name IS NOT NULL GROUP BY company_name
),
cells AS (
  SELECT CASE WHEN lb.company_name IS NULL THEN '[' || lb.customer_id || ']'
              WHEN holders.n > 1 THEN lb.company_name || ' [' || lb.customer_id || ']'
              ELSE lb.company_name END AS company_label,
         lb.region_name,
         lb.product_name || ' - ' || array_to_string(lb.years, ', ') AS cell
  FROM lb LEFT JOIN holders ON holders.company_name = lb.company_name
)
SELECT company_label,
       COALESCE(max(cell) FILTER (WHERE region_name = 'Central'), 'null') AS Central,
       COALESCE(max(cell) FILTER (WHERE region_name = 'Eastern'), 'null') AS Eastern,
       COALESCE(max(cell) FILTER (WHERE region_name = 'Northern'), 'null') AS Northern,
       COALESCE(max(cell) FILTER (WHERE region_name = 'Southern'), 'null') AS Southern,
       COALESCE(max(cell) FILTER (WHERE region_name = 'Western'), 'null') AS Western
FROM cells
GROUP BY company_label
