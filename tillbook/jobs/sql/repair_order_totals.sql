-- uses: order_totals
SELECT order_id, total_amount AS old_total, line_sum AS new_total, line_sum <> total_amount AS changed
FROM order_totals
