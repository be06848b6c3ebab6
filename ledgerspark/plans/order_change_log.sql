WITH v AS (
  SELECT DISTINCT order_id, updated_at, customer_id, employee_id,
         CAST(order_date AS TIMESTAMP) AS order_date, CAST(required_date AS TIMESTAMP) AS required_date,
         CAST(shipped_date AS TIMESTAMP) AS shipped_date, ship_via, freight, ship_name, ship_city, ship_country
  FROM sales_orders
),
texts AS (
  SELECT order_id, updated_at, unnest([
    {'n': 'customer_id', 'v': CAST(customer_id AS VARCHAR)}, {'n': 'employee_id', 'v': CAST(employee_id AS VARCHAR)},
    {'n': 'order_date', 'v': CAST(order_date AS VARCHAR)}, {'n': 'required_date', 'v': CAST(required_date AS VARCHAR)},
    {'n': 'shipped_date', 'v': CAST(shipped_date AS VARCHAR)}, {'n': 'ship_via', 'v': CAST(ship_via AS VARCHAR)},
    {'n': 'freight', 'v': CAST(freight AS VARCHAR)}, {'n': 'ship_name', 'v': ship_name},
    {'n': 'ship_city', 'v': ship_city}, {'n': 'ship_country', 'v': ship_country}]) AS c
  FROM v
),
beside AS (
  SELECT order_id, updated_at, c.n AS column_name, c.v AS new_value,
         lag(updated_at) OVER w AS previous_at, lag(c.v) OVER w AS old_value
  FROM texts
  WINDOW w AS (PARTITION BY order_id, c.n ORDER BY updated_at)
)
SELECT order_id, updated_at, previous_at, column_name, old_value, new_value
FROM beside
WHERE previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
