SELECT name_key, count(DISTINCT customer_id) AS customer_count, list_sort(list(DISTINCT customer_id)) AS customers
FROM (SELECT customer_id, lower(regexp_replace(company_name, '^\s+|\s+$', '', 'g')) AS name_key
      FROM customers WHERE company_name IS NOT NULL) x
GROUP BY name_key HAVING count(DISTINCT customer_id) >= 2
