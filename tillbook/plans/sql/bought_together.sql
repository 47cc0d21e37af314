WITH named AS (SELECT order_id, product_id, product_name FROM order_items JOIN products USING (product_id))
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, a.product_name AS product_a,
       b.product_name AS product_b, count(*) AS times_bought_together
FROM named AS a JOIN named AS b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
HAVING times_bought_together >= 4
