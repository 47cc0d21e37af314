SELECT 'orders_' || if(year(order_date) IN (2024, 2025, 2026), year(order_date)::VARCHAR, 'default') AS partition_name,
       count(*) AS orders, sum(total_amount) AS total_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(if(year(order_date) >= 2026, total_amount, 0)) AS amount_since_2026
FROM order_headers
GROUP BY ALL
