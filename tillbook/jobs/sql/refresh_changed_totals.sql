-- uses: valid_item_changes, edited_lines
SELECT order_id, total_amount AS old_total, count(order_item_id) AS line_count,
       ifnull(sum(round(unit_price * quantity * (1 - discount_pct), 2)), 0) AS new_total
FROM order_headers LEFT JOIN edited_lines USING (order_id)
WHERE order_id IN (SELECT order_id FROM valid_item_changes WHERE change_type <> 'DELETE')
   OR order_id IN (SELECT order_id FROM order_items SEMI JOIN valid_item_changes USING (order_item_id))
GROUP BY ALL
