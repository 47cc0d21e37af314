-- uses: customer_value
SELECT buyer_type, customers,
       round((100 * customers / sum(customers) OVER ())::DECIMAL(38, 8), 1)::DOUBLE AS pct_of_customers,
       orders, revenue,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 1)::DOUBLE AS revenue_share_pct,
       round((revenue / customers)::DECIMAL(38, 8), 2) AS avg_lifetime_value,
       round(idle_days::DECIMAL(38, 8))::DOUBLE AS avg_days_since_last_order
FROM (
    SELECT buyer_type, count(*) AS customers, sum(completed_orders)::BIGINT AS orders,
           sum(lifetime_revenue) AS revenue, avg(days_since_last_order) AS idle_days
    FROM customer_value
    GROUP BY ALL
)
