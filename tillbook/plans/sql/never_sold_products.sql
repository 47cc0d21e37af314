SELECT * EXCLUDE (cost_price), cost_price * stock AS capital_tied_up
FROM products ANTI JOIN order_items USING (product_id)
