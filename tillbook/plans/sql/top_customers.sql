-- uses: customer_value
SELECT * EXCLUDE (email, total_orders, cancelled_orders, returned_orders)
FROM customer_value
WHERE buyer_type <> 'NEVER_PURCHASED'
QUALIFY row_number() OVER (ORDER BY lifetime_revenue DESC, customer_id) <= 20
