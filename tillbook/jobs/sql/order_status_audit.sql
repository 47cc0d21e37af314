-- uses: counting_status_updates
SELECT update_id AS history_id, update_id, order_id, old_status, new_status, changed_at,
       ifnull(changed_by, 'batch') AS changed_by
FROM counting_status_updates
WHERE old_status <> new_status
