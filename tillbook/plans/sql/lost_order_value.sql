SELECT ifnull(sum(total_amount), 0) AS ordered_value,
       ifnull(sum(if(status = 'CANCELLED', total_amount, 0)), 0) AS cancelled_value,
       ifnull(sum(if(status = 'RETURNED', total_amount, 0)), 0) AS returned_value,
       cancelled_value + returned_value AS lost_value,
       round((100 * lost_value / nullif(ordered_value, 0))::DECIMAL(38, 8), 1)::DOUBLE AS loss_rate_pct
FROM order_headers
