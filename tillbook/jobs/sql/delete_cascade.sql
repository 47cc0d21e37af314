WITH doomed AS (
    SELECT order_id FROM delete_requests
    UNION
    SELECT order_id FROM order_headers SEMI JOIN delete_requests USING (customer_id)
)
SELECT 'customers' AS table_name, customer_id AS record_id FROM customers SEMI JOIN delete_requests USING (customer_id)
UNION ALL
SELECT 'order_headers', order_id FROM order_headers SEMI JOIN doomed USING (order_id)
UNION ALL
SELECT 'order_items', order_item_id FROM order_items SEMI JOIN doomed USING (order_id)
UNION ALL
SELECT 'payments', payment_id FROM payments SEMI JOIN doomed USING (order_id)
