-- uses: buyers
SELECT *,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New / Promising'
            WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk - was valuable'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'Cannot Lose Them'
            WHEN r_score <= 2 THEN 'Hibernating'
            ELSE 'Needs Attention' END AS segment
FROM (
    SELECT customer_id, name, city, DATE '2026-09-04' - last_order_date AS recency_days, orders AS frequency,
           revenue AS monetary,
           ntile(5) OVER (ORDER BY last_order_date, customer_id) AS r_score,
           ntile(5) OVER (ORDER BY orders, customer_id) AS f_score,
           ntile(5) OVER (ORDER BY revenue, customer_id) AS m_score,
           concat(r_score, f_score, m_score) AS rfm_cell
    FROM buyers
)
