WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
cf AS (
  SELECT l.order_id, o.customer_id, c.company_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
         p.product_id, p.product_name, k.category_id, k.category_name,
         l.unit_price, l.quantity, l.unit_price * l.quantity AS line_total
  FROM order_lines l
  JOIN o ON o.order_id = l.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = l.product_id
  JOIN categories k ON k.category_id = p.category_id
),
tl AS (
  SELECT DISTINCT category_id, category_name, order_year, product_id, product_name,
         line_total AS top_total
  FROM (SELECT *, max(line_total) OVER (PARTITION BY category_id, order_year) AS mx
        FROM cf WHERE order_year IS NOT NULL AND line_total IS NOT NULL) x
  WHERE line_total = mx
),
tb AS (
  SELECT DISTINCT cf.category_id, cf.category_name, cf.order_year, cf.product_id,
         cf.product_name, cf.company_name, cf.line_total
  FROM cf
  WHERE EXISTS (SELECT 1 FROM tl WHERE tl.category_id = cf.category_id
                AND tl.order_year = cf.order_year AND tl.product_id = cf.product_id)
),
ex AS (
  SELECT DISTINCT x.category_id, x.category_name, x.order_year,
         lab.label_product_id, lab.label_product_name, x.company_name, x.line_total AS total,
         x.line_total = x.hi AS is_max, x.line_total = x.lo AS is_min
  FROM (SELECT *, min(line_total) OVER w AS lo, max(line_total) OVER w AS hi
        FROM tb WHERE line_total IS NOT NULL
        WINDOW w AS (PARTITION BY category_id, order_year)) x
  JOIN (SELECT category_id, order_year, min(product_id) AS label_product_id,
               arg_min(product_name, product_id) AS label_product_name
        FROM tl GROUP BY category_id, order_year) lab
    ON lab.category_id = x.category_id AND lab.order_year = x.order_year
  WHERE x.line_total = x.lo OR x.line_total = x.hi
),
sm AS (
  SELECT category_name, order_year,
         string_agg(COALESCE(label_product_name, 'None') || ' ' || COALESCE(company_name, 'None')
                    || '-' || CASE WHEN total IS NULL THEN 'nan' ELSE
  regexp_replace(CASE WHEN strpos(CAST(total AS VARCHAR), '.') = 0
                      THEN CAST(total AS VARCHAR) || '.0' ELSE CAST(total AS VARCHAR) END,
                 '(\.[0-9]*?[0-9])0+$', '\1') END,
                    ', ' ORDER BY total DESC, company_name ASC NULLS LAST) AS summary
  FROM ex
  GROUP BY category_name, order_year
)
SELECT * FROM sm
