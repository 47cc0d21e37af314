-- uses: order_summary
SELECT DATE '2026-06-06' AS window_start, DATE '2026-09-04' AS window_end, count(*) AS orders,
       count(DISTINCT customer_id) AS active_customers, sum(total_amount) AS revenue,
       round(avg(total_amount)::DECIMAL(38, 8), 2) AS avg_order_value, sum(total_amount - cost) AS gross_profit
FROM order_summary
WHERE status NOT IN ('CANCELLED', 'RETURNED') AND order_date >= DATE '2026-06-06'
