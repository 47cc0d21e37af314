-- uses: buyers
SELECT customer_id, name, city, orders, revenue, rank() OVER by_revenue AS revenue_rank,
       dense_rank() OVER by_revenue AS dense_rank, row_number() OVER untied AS row_num,
       round((100 * percent_rank() OVER (ORDER BY revenue))::DECIMAL(38, 8), 1)::DOUBLE AS percentile,
       ntile(4) OVER untied AS revenue_quartile
FROM buyers
WINDOW by_revenue AS (ORDER BY revenue DESC), untied AS (ORDER BY revenue DESC, customer_id)
