WITH ds AS (
  SELECT s.title_id, s.qty, CAST(year(s.ord_date) AS INTEGER) AS sale_year, t.price, t.pub_id, t.type,
         s.qty * t.price AS revenue
  FROM title_sales s JOIN titles t ON t.title_id = s.title_id WHERE s.ord_date IS NOT NULL
)
SELECT ta.au_id, max(a.au_fname) AS au_fname, max(a.au_lname) AS au_lname, ds.sale_year,
       CAST(COALESCE(sum(ds.qty), 0) AS BIGINT) AS units,
       CAST(COALESCE(sum(ds.revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM ds JOIN title_authors ta ON ta.title_id = ds.title_id
LEFT JOIN authors a ON a.au_id = ta.au_id
GROUP BY ta.au_id, ds.sale_year
