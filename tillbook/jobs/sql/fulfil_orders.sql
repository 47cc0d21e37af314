WITH due AS (
    SELECT product_id, quantity
    FROM order_items JOIN order_headers USING (order_id)
    WHERE status = 'PLACED' AND order_date <= DATE '2026-09-04'
)
SELECT *, if(units > old_stock, old_stock, old_stock - units) AS stock, units > old_stock AS is_short
FROM (
    SELECT product_id, stock AS old_stock, ifnull(sum(quantity), 0)::BIGINT AS units
    FROM products LEFT JOIN due USING (product_id)
    GROUP BY ALL
)
