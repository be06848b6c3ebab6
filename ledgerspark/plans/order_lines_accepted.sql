SELECT l.*
FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM sales_orders)
  AND l.product_id IS NOT NULL
  AND l.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  AND l.unit_price IS NOT NULL AND l.unit_price >= 0
  AND l.quantity IS NOT NULL AND l.quantity > 0
