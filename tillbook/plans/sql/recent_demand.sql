-- uses: order_lines
SELECT product_id, sum(quantity)::BIGINT AS units
FROM order_lines
WHERE order_date >= DATE '2026-06-06' AND order_status = 'COMPLETED'
GROUP BY ALL
