-- uses: buyers
SELECT customer_id, name, city, orders, revenue AS lifetime_revenue,
       round((revenue / orders)::DECIMAL(38, 8), 2) AS avg_order_value, first_order_date, last_order_date,
       last_order_date - first_order_date AS active_span_days
FROM buyers
QUALIFY row_number() OVER (ORDER BY revenue DESC, customer_id) <= 15
