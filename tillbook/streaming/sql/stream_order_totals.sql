-- uses: refresh_changed_totals
SELECT order_id, new_total IS NOT NULL AS touched, ifnull(new_total, total_amount) AS total_amount
FROM order_headers LEFT JOIN refresh_changed_totals USING (order_id)
