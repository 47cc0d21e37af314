SELECT order_id FROM order_headers WHERE order_date = DATE '2026-08-15'
UNION
SELECT order_id FROM order_headers WHERE status = 'CANCELLED'
