-- uses: cohort_orders
WITH members AS (
    SELECT customer_id, list(DISTINCT month_offset) AS active_at,
           date_diff('month', min(month), max(max(month)) OVER ()) AS age
    FROM cohort_orders
    GROUP BY customer_id
)
SELECT month_offset, count(*) AS eligible_customers,
       count_if(list_contains(active_at, month_offset))::BIGINT AS active_customers,
       round((100 * active_customers / eligible_customers)::DECIMAL(38, 8), 1)::DOUBLE AS retention_pct
FROM (SELECT active_at, unnest(generate_series(0, least(age, 6))) AS month_offset FROM members)
GROUP BY month_offset
