SELECT * REPLACE (ifnull(discount_pct, 0) AS discount_pct)
FROM item_changes
WHERE change_type = 'DELETE'
   OR change_type IN ('INSERT', 'UPDATE')
      AND order_id IN (SELECT order_id FROM order_headers) AND product_id IN (SELECT product_id FROM products)
      AND quantity > 0 AND unit_price >= 0 AND floor(ifnull(discount_pct, 0)) = 0
