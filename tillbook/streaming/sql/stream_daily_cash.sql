SELECT payment_date, method, count(*) AS attempts, count_if(payment_status = 'FAILED')::BIGINT AS failed,
       round((100 * failed / attempts)::DECIMAL(38, 8), 2)::DOUBLE AS failure_rate_pct,
       sum(if(payment_status = 'PAID', amount, 0)) AS collected,
       sum(if(payment_status = 'REFUNDED', amount, 0)) AS refunded_value, collected - refunded_value AS net_cash
FROM payments
GROUP BY payment_date, method
