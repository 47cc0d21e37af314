SELECT (SELECT ifnull(max(payment_id), 0) FROM payments) + row_number() OVER (ORDER BY order_id) AS payment_id,
       order_id, order_date AS payment_date, total_amount AS amount, 'UPI' AS method, 'PAID' AS payment_status
FROM order_headers ANTI JOIN payments USING (order_id)
WHERE status = 'PLACED'
