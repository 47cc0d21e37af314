SELECT order_id, total_amount, count(order_item_id) AS line_count,
       ifnull(sum(round(unit_price * quantity * (1 - discount_pct), 2)), 0) AS line_sum
FROM order_headers LEFT JOIN order_items USING (order_id)
GROUP BY ALL
