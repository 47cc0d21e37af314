-- uses: order_lines
SELECT order_item_id, payment_id, customer_name AS name, order_id, order_date, status, product_name, quantity,
       unit_price, discount_pct, line_revenue AS line_total, total_amount, payment_status
FROM order_lines
JOIN order_headers USING (order_id, order_date)
LEFT JOIN payments USING (order_id)
