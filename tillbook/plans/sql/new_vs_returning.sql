-- uses: cohort_orders
SELECT month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT if(month_offset = 0, customer_id, NULL)) AS new_customers,
       active_customers - new_customers AS returning_customers, sum(total_amount) AS revenue
FROM cohort_orders
GROUP BY month
