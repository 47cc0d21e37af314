-- uses: valid_item_changes
SELECT * FROM order_items ANTI JOIN valid_item_changes USING (order_item_id)
UNION ALL
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct
FROM valid_item_changes
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, item_change_id DESC) = 1
    AND change_type <> 'DELETE'
