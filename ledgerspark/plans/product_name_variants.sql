SELECT name_key, list_sort(list(DISTINCT product_name)) AS spellings, count(DISTINCT product_id) AS products
FROM (SELECT product_id, product_name,
             lower(regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key
      FROM products WHERE product_name IS NOT NULL) x
GROUP BY name_key HAVING count(DISTINCT product_name) >= 2
