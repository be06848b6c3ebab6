SELECT u.stor_id, u.title_id, t.title, u.units, u.rank FROM (
  SELECT stor_id, title_id, CAST(sum(qty) AS BIGINT) AS units,
         CAST(rank() OVER (PARTITION BY stor_id ORDER BY sum(qty) DESC) AS INTEGER) AS rank
  FROM title_sales WHERE stor_id IS NOT NULL AND title_id IS NOT NULL AND qty IS NOT NULL
  GROUP BY stor_id, title_id
) u LEFT JOIN titles t ON t.title_id = u.title_id WHERE u.rank <= 3
