WITH ds AS (
  SELECT s.title_id, s.qty, CAST(year(s.ord_date) AS INTEGER) AS sale_year, t.price, t.pub_id, t.type,
         s.qty * t.price AS revenue
  FROM title_sales s JOIN titles t ON t.title_id = s.title_id WHERE s.ord_date IS NOT NULL
)
SELECT pub_id, type, sale_year, CAST(COALESCE(sum(qty), 0) AS BIGINT) AS units,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM ds GROUP BY pub_id, type, sale_year
