-- uses: order_lines
WITH per_order AS (
    SELECT category, order_id, sum(line_revenue) AS ordered,
           sum(if(order_status = 'CANCELLED', line_revenue, NULL)) AS cancelled,
           sum(if(order_status = 'RETURNED', line_revenue, NULL)) AS returned
    FROM order_lines
    GROUP BY ALL
)
SELECT category, count(cancelled) AS cancelled_orders, count(returned) AS returned_orders,
       sum(cancelled) AS cancelled_value, sum(returned) AS returned_value,
       sum(ifnull(cancelled, returned)) AS total_lost_value,
       round((100 * total_lost_value / nullif(sum(ordered), 0))::DECIMAL(38, 8), 1)::DOUBLE AS loss_rate_pct
FROM per_order
GROUP BY category
