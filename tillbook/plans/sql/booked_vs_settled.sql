SELECT date_trunc('month', day)::DATE AS month, sum(booked) AS booked_amount, sum(cash) AS net_cash_collected,
       sum(cash - booked) AS variance
FROM (
    SELECT order_date AS day, total_amount AS booked, 0 AS cash
    FROM order_headers
    WHERE status IN ('SHIPPED', 'COMPLETED')
    UNION ALL
    SELECT payment_date, 0, amount * ((payment_status = 'PAID')::INT - (payment_status = 'REFUNDED')::INT)
    FROM payments
)
GROUP BY ALL
