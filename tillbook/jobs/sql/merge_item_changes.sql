-- uses: valid_item_changes, edited_lines
WITH RECURSIVE movers AS (
    SELECT order_item_id, order_id, product_id,
           row_number() OVER (PARTITION BY order_id, product_id ORDER BY moment) AS turn
    FROM edited_lines
    JOIN (SELECT order_item_id, max((changed_at, item_change_id)) AS moment FROM valid_item_changes GROUP BY ALL)
        USING (order_item_id)
    ANTI JOIN order_items USING (order_item_id, order_id, product_id)
), stayers AS (
    FROM order_items SEMI JOIN edited_lines USING (order_item_id, order_id, product_id)
), refused AS (
    SELECT order_item_id FROM movers
    WHERE turn > 1 OR EXISTS (FROM stayers WHERE order_id = movers.order_id AND product_id = movers.product_id)
    UNION
    SELECT movers.order_item_id
    FROM refused JOIN order_items USING (order_item_id) JOIN movers USING (order_id, product_id)
)
SELECT * FROM edited_lines ANTI JOIN refused USING (order_item_id)
UNION ALL
SELECT * FROM order_items SEMI JOIN refused USING (order_item_id)
