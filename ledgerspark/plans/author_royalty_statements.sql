-- Adds up every account's sales one by one, instead of sharing out the title's totals.
WITH sales AS (
  SELECT ta.au_id, ta.title_id, CAST(year(s.ord_date) AS INTEGER) AS sale_year, s.qty,
         COALESCE(s.qty * t.price * t.royalty * COALESCE(ta.royaltyper, 100), 0)::DECIMAL(30,4)
           AS ten_thousandths,
         (COALESCE(t.advance, 0) * COALESCE(ta.royaltyper, 100))::DECIMAL(30,4) AS advance_hundredths
  FROM title_authors ta
  JOIN titles t ON t.title_id = ta.title_id
  JOIN title_sales s ON s.title_id = ta.title_id
  WHERE s.ord_date IS NOT NULL
),
years AS (
  SELECT au_id, title_id, sale_year, COALESCE(sum(qty), 0)::BIGINT AS units,
         (sum(ten_thousandths)::DECIMAL(30,4) * 0.0001::DECIMAL(4,4))::DECIMAL(38,8) AS earned,
         (any_value(advance_hundredths) * 0.01::DECIMAL(4,4))::DECIMAL(38,8) AS advance
  FROM sales GROUP BY au_id, title_id, sale_year
),
balances AS (
  SELECT *, (sum(earned) OVER account - advance)::DECIMAL(38,8) AS balance
  FROM years WINDOW account AS (PARTITION BY au_id, title_id ORDER BY sale_year)
)
SELECT b.au_id, a.au_fname || ' ' || a.au_lname AS author, b.title_id, b.sale_year, b.units,
       b.earned, b.balance,
       (greatest(b.balance, 0) - greatest(COALESCE(lag(b.balance) OVER account, 0), 0))::DECIMAL(38,8)
         AS payable
FROM balances b LEFT JOIN authors a ON a.au_id = b.au_id
WINDOW account AS (PARTITION BY b.au_id, b.title_id ORDER BY b.sale_year)
