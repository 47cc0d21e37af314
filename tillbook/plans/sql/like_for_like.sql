-- uses: completed_orders
SELECT yr, orders, revenue, round(mean::DECIMAL(38, 8), 2) AS avg_order_value,
       round((100 * orders / lag(orders) OVER years - 100)::DECIMAL(38, 8), 1)::DOUBLE AS orders_change_pct,
       round((100 * revenue / nullif(lag(revenue) OVER years, 0) - 100)::DECIMAL(38, 8), 1)::DOUBLE
           AS revenue_change_pct,
       round((100 * mean / nullif(lag(mean) OVER years, 0) - 100)::DECIMAL(38, 8), 1)::DOUBLE AS aov_change_pct
FROM (
    SELECT year(order_date) AS yr, count(*) AS orders, sum(total_amount) AS revenue, avg(total_amount) AS mean
    FROM completed_orders
    WHERE month(order_date) <= 8
    GROUP BY ALL
)
WINDOW years AS (ORDER BY yr)
