-- uses: order_lines
SELECT order_id, order_date, customer_name, city, category, product_name, quantity, unit_price, discount_pct,
       line_revenue, order_status, ifnull(payment_status, 'NO_PAYMENT') AS payment_status
FROM order_lines LEFT JOIN (FROM payments WHERE payment_status = 'PAID') USING (order_id)
WHERE order_month = DATE '2026-07-01'
