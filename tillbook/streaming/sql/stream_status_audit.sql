-- uses: counting_status_updates
SELECT order_id, arg_max(new_status, turn) AS status, count_if(old_status <> new_status)::BIGINT AS changes,
       max(if(old_status <> new_status, changed_at, NULL)) AS last_changed_at
FROM counting_status_updates
GROUP BY order_id
