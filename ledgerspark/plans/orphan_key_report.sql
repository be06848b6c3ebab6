SELECT 'order_lines.order_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.order_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM order_lines x
UNION ALL
SELECT 'order_lines.product_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.product_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows
FROM order_lines x
UNION ALL
SELECT 'sales_orders.customer_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.customer_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM sales_orders x
UNION ALL
SELECT 'sales_orders.employee_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.employee_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.employee_id IS NOT NULL AND x.employee_id NOT IN (SELECT employee_id FROM employee_territories WHERE employee_id IS NOT NULL)) AS orphan_rows
FROM sales_orders x
UNION ALL
SELECT 'products.category_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.category_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.category_id IS NOT NULL AND x.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)) AS orphan_rows
FROM products x
UNION ALL
SELECT 'territories.region_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.region_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.region_id IS NOT NULL AND x.region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)) AS orphan_rows
FROM territories x
UNION ALL
SELECT 'employee_territories.territory_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.territory_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.territory_id IS NOT NULL AND x.territory_id NOT IN (SELECT territory_id FROM territories WHERE territory_id IS NOT NULL)) AS orphan_rows
FROM employee_territories x
UNION ALL
SELECT 'title_sales.title_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.title_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.title_id IS NOT NULL AND x.title_id NOT IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL)) AS orphan_rows
FROM title_sales x
UNION ALL
SELECT 'title_authors.title_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.title_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.title_id IS NOT NULL AND x.title_id NOT IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL)) AS orphan_rows
FROM title_authors x
UNION ALL
SELECT 'title_authors.au_id' AS reference, count(*) AS rows,
       count(*) FILTER (WHERE x.au_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE x.au_id IS NOT NULL AND x.au_id NOT IN (SELECT au_id FROM authors WHERE au_id IS NOT NULL)) AS orphan_rows
FROM title_authors x
