SELECT DISTINCT order_id, product_id FROM order_items SEMI JOIN products USING (product_id)
