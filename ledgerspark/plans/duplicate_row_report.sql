SELECT 'regions' AS table_name,
       (SELECT count(*) FROM regions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM regions)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT region_id FROM regions WHERE region_id IS NOT NULL GROUP BY region_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'categories' AS table_name,
       (SELECT count(*) FROM categories) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT category_id FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'territories' AS table_name,
       (SELECT count(*) FROM territories) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM territories)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT territory_id FROM territories WHERE territory_id IS NOT NULL GROUP BY territory_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'employee_territories' AS table_name,
       (SELECT count(*) FROM employee_territories) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_territories)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT employee_id FROM employee_territories WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'customers' AS table_name,
       (SELECT count(*) FROM customers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'products' AS table_name,
       (SELECT count(*) FROM products) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'sales_orders' AS table_name,
       (SELECT count(*) FROM sales_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'order_lines' AS table_name,
       (SELECT count(*) FROM order_lines) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'authors' AS table_name,
       (SELECT count(*) FROM authors) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM authors)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT au_id FROM authors WHERE au_id IS NOT NULL GROUP BY au_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'titles' AS table_name,
       (SELECT count(*) FROM titles) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM titles)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT title_id FROM titles WHERE title_id IS NOT NULL GROUP BY title_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'title_authors' AS table_name,
       (SELECT count(*) FROM title_authors) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_authors)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT au_id FROM title_authors WHERE au_id IS NOT NULL GROUP BY au_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'title_sales' AS table_name,
       (SELECT count(*) FROM title_sales) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_sales)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT stor_id FROM title_sales WHERE stor_id IS NOT NULL GROUP BY stor_id HAVING count(*) > 1)) AS repeated_keys
