SELECT * FROM (
  SELECT s.*,
         CASE
           WHEN s.title_id IS NULL THEN 'null_title'
           WHEN s.title_id NOT IN (SELECT title_id FROM titles) THEN 'unknown_title'
           WHEN s.ord_date IS NULL THEN 'null_date'
           WHEN s.qty IS NULL THEN 'null_quantity'
           WHEN s.qty <= 0 THEN 'non_positive_quantity'
         END AS reason
  FROM title_sales s
) WHERE reason IS NOT NULL
