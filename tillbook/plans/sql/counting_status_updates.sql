SELECT *, lag(new_status, 1, status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS old_status,
       row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS turn
FROM (SELECT DISTINCT * FROM status_updates) JOIN order_headers USING (order_id)
WHERE new_status IN ('PLACED', 'SHIPPED', 'COMPLETED', 'CANCELLED', 'RETURNED')
