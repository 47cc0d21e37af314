-- uses: order_totals
UNPIVOT (
    SELECT (SELECT count(*) FROM order_items ANTI JOIN order_headers USING (order_id)) AS orphan_order_items,
           (SELECT count(*) FROM payments ANTI JOIN order_headers USING (order_id)) AS orphan_payments,
           (SELECT count(*) FROM order_totals WHERE line_count > 0 AND abs(line_sum - total_amount) > 0.01)
               AS header_vs_lines,
           (SELECT count(*) FROM order_totals WHERE line_count = 0) AS orders_without_lines,
           (SELECT count(*) FROM order_headers ANTI JOIN customers USING (customer_id)) AS orders_without_customer,
           (SELECT count(*) FROM order_items ANTI JOIN products USING (product_id)) AS items_without_product
)
ON COLUMNS(*) INTO NAME check_name VALUE bad_rows
