-- uses: completed_orders
SELECT customer_id, name, email, phone, city, state, count(*) AS orders, sum(total_amount) AS revenue,
       max(total_amount) AS biggest_order, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM completed_orders JOIN customers USING (customer_id)
GROUP BY ALL
