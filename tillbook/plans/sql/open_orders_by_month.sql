SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
       count_if(status = 'COMPLETED')::BIGINT AS completed_orders, count(open_amount) AS open_orders,
       ifnull(sum(open_amount), 0) AS open_value,
       round((100 * open_orders / orders)::DECIMAL(38, 8), 1)::DOUBLE AS open_orders_pct
FROM (SELECT *, if(status IN ('PLACED', 'SHIPPED'), total_amount, NULL) AS open_amount FROM order_headers)
GROUP BY month
