-- uses: order_summary
SELECT count(*) AS total_orders, count(sale) AS completed_orders, count(DISTINCT customer_id) AS buying_customers,
       sum(sale) AS revenue, sum(sale - cost) AS gross_profit,
       round((100 * sum(sale - cost) / nullif(sum(sale), 0))::DECIMAL(38, 8), 1)::DOUBLE AS gross_margin_pct,
       round(avg(sale)::DECIMAL(38, 8), 2) AS avg_order_value,
       round(avg(if(status = 'CANCELLED', 100, 0))::DECIMAL(38, 8), 2)::DOUBLE AS cancellation_rate_pct,
       round(avg(if(status = 'RETURNED', 100, 0))::DECIMAL(38, 8), 2)::DOUBLE AS return_rate_pct,
       sum(net_collected) AS net_cash_collected
FROM (SELECT *, if(status = 'COMPLETED', total_amount, NULL) AS sale FROM order_summary)
