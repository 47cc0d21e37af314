-- uses: revenue_by_month
SELECT order_month AS month, orders, revenue, sum(revenue) OVER months AS running_total,
       lag(revenue) OVER months AS prev_month_revenue,
       round((100 * revenue / nullif(prev_month_revenue, 0) - 100)::DECIMAL(38, 8), 1)::DOUBLE AS mom_growth_pct,
       round((avg(revenue) OVER (months ROWS 2 PRECEDING))::DECIMAL(38, 4), 2) AS revenue_3m_moving_avg
FROM revenue_by_month
WINDOW months AS (ORDER BY order_month)
