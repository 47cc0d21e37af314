-- uses: order_payments
SELECT * FROM order_payments
