-- uses: completed_orders
SELECT customer_id, name, len(days) AS orders,
       round(list_avg(gaps)::DECIMAL(38, 8), 1)::DOUBLE AS avg_days_between_orders,
       list_min(gaps) AS fastest_repeat_days, list_max(gaps) AS longest_gap_days,
       days[-1] AS last_order_date, DATE '2026-09-04' - days[-1] AS days_since_last_order
FROM (
    SELECT *, [pair[1] - pair[2] FOR pair IN list_zip(days[2:], days, true)] AS gaps
    FROM (SELECT customer_id, list(order_date ORDER BY order_date) AS days FROM completed_orders GROUP BY ALL)
)
JOIN customers USING (customer_id)
WHERE len(days) >= 5
