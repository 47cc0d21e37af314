-- uses: completed_orders
SELECT len(quantities) AS lines_in_order, count(*) AS orders,
       round(avg(list_sum(quantities))::DECIMAL(38, 8), 2)::DOUBLE AS avg_units,
       round(avg(total_amount)::DECIMAL(38, 8), 2) AS avg_order_value, sum(total_amount) AS revenue
FROM (SELECT order_id, list(quantity) AS quantities FROM order_items GROUP BY ALL)
JOIN completed_orders USING (order_id)
GROUP BY ALL
