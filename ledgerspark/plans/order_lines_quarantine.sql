SELECT * FROM (
  SELECT l.*,
         CASE
           WHEN l.order_id NOT IN (SELECT order_id FROM sales_orders) THEN 'unknown_order'
           WHEN l.product_id IS NULL THEN 'null_product'
           WHEN l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
           WHEN l.unit_price IS NULL THEN 'null_price'
           WHEN l.unit_price < 0 THEN 'negative_price'
           WHEN l.quantity IS NULL THEN 'null_quantity'
           WHEN l.quantity <= 0 THEN 'non_positive_quantity'
         END AS reason
  FROM order_lines l
) WHERE reason IS NOT NULL
