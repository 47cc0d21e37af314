-- uses: basket_lines
SELECT a.product_id, b.product_id AS other_id, count(*) AS orders
FROM basket_lines AS a JOIN basket_lines AS b USING (order_id)
GROUP BY ALL
