SELECT order_id, order_date, name AS customer_name, city, channel, status, total_amount
FROM order_headers JOIN customers USING (customer_id)
WHERE order_date >= DATE '2026-08-01'
