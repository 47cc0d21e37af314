-- uses: completed_orders
SELECT order_id, name, order_date, total_amount,
       round((total_amount - revenue / orders)::DECIMAL(38, 8), 2) AS amount_above_average
FROM (SELECT *, sum(total_amount) OVER () AS revenue, count(*) OVER () AS orders FROM completed_orders)
JOIN customers USING (customer_id)
WHERE total_amount * orders > 3 * revenue
