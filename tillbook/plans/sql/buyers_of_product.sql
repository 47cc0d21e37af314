SELECT DISTINCT customer_id, name
FROM order_items JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
WHERE product_id = 3
