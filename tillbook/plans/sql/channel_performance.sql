-- uses: order_summary
SELECT *,
       round((100 * gross_profit / nullif(revenue, 0))::DECIMAL(38, 8), 1)::DOUBLE AS gross_margin_pct,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 1)::DOUBLE AS revenue_share_pct
FROM (
    SELECT channel, count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue,
           round(avg(total_amount)::DECIMAL(38, 8), 2) AS avg_order_value, sum(total_amount - cost) AS gross_profit
    FROM order_summary
    WHERE status = 'COMPLETED'
    GROUP BY ALL
)
