-- uses: cohort_orders
SELECT cohort_month, max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size, month_offset,
       active_customers, round((100 * active_customers / cohort_size)::DECIMAL(38, 8), 1)::DOUBLE AS retention_pct,
       revenue
FROM (
    SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS active_customers, sum(total_amount) AS revenue
    FROM cohort_orders
    WHERE month_offset <= 6
    GROUP BY ALL
)
