-- uses: counting_status_updates
SELECT order_id, stored.status AS old_status, ifnull(arg_max(new_status, turn), stored.status) AS status,
       max(changed_at) AS updated_at
FROM order_headers AS stored LEFT JOIN counting_status_updates USING (order_id)
GROUP BY order_id, stored.status
