-- uses: completed_orders
WITH typed AS (
    SELECT *, if(order_id = first(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id),
                 'FIRST ORDER', 'REPEAT ORDER') AS order_type
    FROM completed_orders
)
SELECT *,
       round((revenue / orders)::DECIMAL(38, 8), 2) AS avg_order_value,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 1)::DOUBLE AS revenue_share_pct
FROM (
    SELECT order_type, count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(total_amount) AS revenue
    FROM typed
    GROUP BY ALL
)
