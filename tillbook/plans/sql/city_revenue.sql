-- uses: buyers
SELECT *,
       round((revenue / orders)::DECIMAL(38, 8), 2) AS avg_order_value,
       round((revenue / customers)::DECIMAL(38, 8), 2) AS revenue_per_customer
FROM (
    SELECT state, city, count(*) AS customers, sum(orders)::BIGINT AS orders, sum(revenue) AS revenue
    FROM buyers
    GROUP BY ALL
)
WHERE orders >= 10
