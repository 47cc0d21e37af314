-- uses: counting_price_changes
WITH prices AS (
    SELECT product_id, valid_from, arg_max(new_price, (changed_at, price_change_id)) AS list_price
    FROM (
        SELECT product_id, valid_from, new_price, changed_at, price_change_id FROM counting_price_changes
        UNION ALL
        SELECT product_id, DATE '2024-01-01', price, '-infinity'::TIMESTAMPTZ, 0 FROM products
    )
    GROUP BY ALL
)
SELECT order_item_id, lines.product_id, order_date, unit_price, list_price, valid_from,
       unit_price - list_price AS price_gap
FROM (FROM order_items JOIN order_headers USING (order_id) SEMI JOIN products USING (product_id)) AS lines
ASOF LEFT JOIN prices ON lines.product_id = prices.product_id AND order_date >= valid_from
