-- uses: customer_value
SELECT *,
       round((revenue / orders)::DECIMAL(38, 8), 2) AS avg_order_value,
       round((revenue / customers)::DECIMAL(38, 8), 2) AS revenue_per_customer
FROM (
    SELECT state, city, count(*) AS customers, sum(completed_orders)::BIGINT AS orders, sum(lifetime_revenue) AS revenue
    FROM customer_value
    GROUP BY ALL
)
WHERE orders > 0
