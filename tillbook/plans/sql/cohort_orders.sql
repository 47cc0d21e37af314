-- uses: completed_orders
SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month,
       date_diff('month', cohort_month, month) AS month_offset
FROM completed_orders
