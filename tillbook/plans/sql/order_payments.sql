WITH by_status AS (
    SELECT order_id, total_amount, list(payment_status) AS statuses,
           sum(if(payment_status = 'PAID', amount, 0)) AS paid_amount,
           sum(if(payment_status = 'REFUNDED', amount, 0)) AS refunded_amount
    FROM order_headers LEFT JOIN payments USING (order_id)
    GROUP BY ALL
)
SELECT order_id, total_amount, paid_amount, refunded_amount, paid_amount - refunded_amount AS net_collected,
       CASE WHEN refunded_amount > 0 THEN 'REFUNDED'
            WHEN paid_amount > 0 THEN 'COLLECTED'
            WHEN list_contains(statuses, 'PENDING') THEN 'AWAITING_PAYMENT'
            WHEN list_contains(statuses, 'FAILED') THEN 'PAYMENT_FAILED'
            ELSE 'NO_PAYMENT_RECORD' END AS payment_state
FROM by_status
