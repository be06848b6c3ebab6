WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
d AS (
  SELECT ship_via, CAST(year(order_date) AS INTEGER) AS order_year,
         date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)) AS delay,
         shipped_date > required_date AS is_late
  FROM o WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL
)
SELECT ship_via, order_year, count(*) AS shipped, avg(delay) AS mean_days,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_days,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late
FROM d GROUP BY ship_via, order_year
