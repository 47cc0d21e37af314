SELECT product_id, price AS old_price, if(repriced, round(price * 1.1, 2), price) AS new_price, repriced
FROM (SELECT *, stock > 100 AND product_id <> ALL (SELECT product_id FROM order_items) AS repriced FROM products)
