WITH cash AS (
    SELECT order_id, sum(CASE payment_status WHEN 'PAID' THEN amount WHEN 'REFUNDED' THEN -amount END) AS net
    FROM payments
    GROUP BY order_id
)
SELECT order_id, customer_id, status, DATE '2026-09-04' - order_date AS age_days,
       if(status NOT IN ('CANCELLED', 'RETURNED'), total_amount, 0) AS amount_due,
       ifnull(net, 0) AS net_collected, amount_due - net_collected AS balance,
       CASE WHEN status IS NULL THEN 'UNKNOWN_ORDER'
            WHEN net_collected < 0 THEN 'OVER_REFUNDED'
            WHEN status IN ('CANCELLED', 'RETURNED') THEN 'REFUND_DUE'
            WHEN balance < 0 THEN 'OVERPAID'
            WHEN net_collected = 0 THEN 'UNPAID'
            ELSE 'PART_PAID' END AS finding
FROM order_headers FULL JOIN cash USING (order_id)
WHERE balance <> 0
