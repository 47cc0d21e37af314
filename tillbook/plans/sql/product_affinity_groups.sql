-- uses: shared_orders
WITH RECURSIVE
    links AS (
        SELECT product_id, other_id FROM shared_orders
        QUALIFY orders >= 4
            AND 20 * orders >= max(orders) OVER (PARTITION BY product_id)
            AND 20 * orders >= max(orders) OVER (PARTITION BY other_id)
    ),
    reachable(origin, product_id) AS (
        SELECT product_id, product_id FROM products
        UNION
        SELECT origin, other_id FROM reachable JOIN links USING (product_id)
    )
SELECT product_id, min(origin) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
