SELECT status, count(*) AS orders,
       round((100 * count(*) / (SELECT count(*) FROM order_headers))::DECIMAL(38, 8), 2)::DOUBLE AS pct_of_orders,
       sum(total_amount) AS order_value, round(avg(total_amount)::DECIMAL(38, 8), 2) AS avg_order_value
FROM order_headers
GROUP BY status
