-- uses: apply_status_updates
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue,
       round(avg(total_amount)::DECIMAL(38, 8), 2) AS avg_order_value
FROM order_headers SEMI JOIN (FROM apply_status_updates WHERE status = 'COMPLETED') USING (order_id)
GROUP BY ALL
