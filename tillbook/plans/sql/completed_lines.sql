-- uses: completed_orders
SELECT *, unit_price * quantity * discount_pct AS given_away, unit_price * quantity - given_away AS value
FROM order_items JOIN completed_orders USING (order_id) JOIN products USING (product_id)
