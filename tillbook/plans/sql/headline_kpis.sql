SELECT count(*) AS total_orders, count(sale) AS completed_orders, count(DISTINCT customer_id) AS buying_customers,
       sum(sale) AS revenue, round(avg(sale)::DECIMAL(38, 8), 2) AS avg_order_value,
       min(sale) AS smallest_order, max(sale) AS largest_order,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (SELECT *, if(status = 'COMPLETED', total_amount, NULL) AS sale FROM order_headers)
