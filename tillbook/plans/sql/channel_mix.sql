-- uses: completed_orders
SELECT *,
       round((revenue / orders)::DECIMAL(38, 8), 2) AS avg_order_value,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 1)::DOUBLE AS revenue_share_pct
FROM (SELECT channel, count(*) AS orders, sum(total_amount) AS revenue FROM completed_orders GROUP BY ALL)
