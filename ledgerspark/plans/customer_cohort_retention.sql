WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
act AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id)
SELECT coh.cohort_month,
       CAST((year(act.month) - year(coh.cohort_month)) * 12 + month(act.month) - month(coh.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active,
       (SELECT count(*) FROM coh c2 WHERE c2.cohort_month = coh.cohort_month) AS cohort_size
FROM act JOIN coh ON coh.customer_id = act.customer_id
GROUP BY coh.cohort_month, months_since
