-- uses: apply_status_updates
WITH reversed AS (
    SELECT product_id, quantity
    FROM order_items JOIN apply_status_updates USING (order_id)
    WHERE old_status IN ('SHIPPED', 'COMPLETED') AND status IN ('CANCELLED', 'RETURNED')
)
SELECT *, old_stock + units_restored AS stock
FROM (
    SELECT product_id, stock AS old_stock, ifnull(sum(quantity), 0)::BIGINT AS units_restored
    FROM products LEFT JOIN reversed USING (product_id)
    GROUP BY ALL
)
