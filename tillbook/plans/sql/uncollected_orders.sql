SELECT order_id, order_date, name AS customer_name, status, total_amount, count(payment_id) AS payment_attempts,
       count(if(payment_status = 'FAILED', 1, NULL)) AS failed_attempts, max(payment_status) AS last_status_seen
FROM order_headers
JOIN customers USING (customer_id)
LEFT JOIN payments USING (order_id)
WHERE status <> 'CANCELLED' AND order_id NOT IN (SELECT order_id FROM payments WHERE payment_status = 'PAID')
GROUP BY ALL
