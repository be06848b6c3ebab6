WITH rv AS (
  SELECT s.title_id, CAST(COALESCE(sum(s.qty * t.price), 0) AS DECIMAL(38,4)) AS revenue
  FROM title_sales s JOIN titles t ON t.title_id = s.title_id
  GROUP BY s.title_id
),
title_rev AS (
  SELECT t.title_id, COALESCE(rv.revenue, 0) AS revenue FROM titles t LEFT JOIN rv ON rv.title_id = t.title_id
)
SELECT ta.title_id, ta.au_id, COALESCE(ta.royaltyper, 0) AS royaltyper,
       CAST(COALESCE(title_rev.revenue, 0) * COALESCE(ta.royaltyper, 0) * 0.01 AS DECIMAL(38,6)) AS amount
FROM title_authors ta LEFT JOIN title_rev ON title_rev.title_id = ta.title_id
UNION ALL
SELECT title_rev.title_id, NULL, CAST(100 - COALESCE(s.shares, 0) AS INTEGER),
       CAST(title_rev.revenue * (100 - COALESCE(s.shares, 0)) * 0.01 AS DECIMAL(38,6))
FROM title_rev LEFT JOIN (SELECT title_id, sum(COALESCE(royaltyper, 0)) AS shares
                   FROM title_authors GROUP BY title_id) s ON s.title_id = title_rev.title_id
WHERE 100 - COALESCE(s.shares, 0) > 0
