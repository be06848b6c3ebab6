WITH latest AS (
  SELECT *
  FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(order_date AS DATE) AS order_day,
       ship_country,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(freight) AS DECIMAL(29,4)) AS freight
FROM latest
WHERE order_date IS NOT NULL
GROUP BY 1, 2
