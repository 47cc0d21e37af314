-- uses: basket_lines
WITH RECURSIVE
    shares AS (
        SELECT product_id, count(*) / (SELECT count(DISTINCT order_id) FROM basket_lines) AS share
        FROM basket_lines
        GROUP BY product_id
    ),
    sightings(order_id, members, member_shares) AS (
        SELECT order_id, [product_id], [share] FROM basket_lines JOIN shares USING (product_id)
        UNION ALL
        SELECT order_id, list_append(members, product_id), list_append(member_shares, share)
        FROM sightings JOIN basket_lines USING (order_id) JOIN shares USING (product_id)
        WHERE len(members) < 4 AND product_id > members[-1]
        QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 4
    )
SELECT array_to_string(members, ',') AS bundle, len(members) AS products, count(*) AS orders,
       list_reduce(list_sort(any_value(member_shares)), lambda so_far, share: so_far / share,
                   count(*) / (SELECT count(DISTINCT order_id) FROM basket_lines)) AS lift
FROM sightings
WHERE len(members) >= 2
GROUP BY members
