-- uses: buyers
SELECT customer_id, customers.name, ifnull(orders, 0) AS orders, ifnull(revenue, 0) AS lifetime_value,
       last_order_date - first_order_date AS active_span_days
FROM customers LEFT JOIN buyers USING (customer_id)
