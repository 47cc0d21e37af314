SELECT method, count(*) AS attempts,
       count_if(payment_status = 'PAID')::BIGINT AS paid, count_if(payment_status = 'FAILED')::BIGINT AS failed,
       count_if(payment_status = 'PENDING')::BIGINT AS pending,
       count_if(payment_status = 'REFUNDED')::BIGINT AS refunded,
       round((100 * failed / attempts)::DECIMAL(38, 8), 2)::DOUBLE AS failure_rate_pct,
       sum(if(payment_status = 'PAID', amount, NULL)) AS collected,
       sum(if(payment_status = 'REFUNDED', amount, NULL)) AS refunded_value
FROM payments
GROUP BY method
