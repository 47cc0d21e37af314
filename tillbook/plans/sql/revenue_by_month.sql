-- uses: completed_orders
SELECT month AS order_month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total_amount) AS revenue, round(avg(total_amount)::DECIMAL(38, 8), 2) AS avg_order_value
FROM completed_orders
GROUP BY ALL
