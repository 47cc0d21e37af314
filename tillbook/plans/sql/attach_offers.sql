-- uses: shared_orders
SELECT anchor.product_id, other_id AS offer_id, orders AS times_bought_together,
       round((100 - 100 * offer.cost_price / offer.price)::DECIMAL(38, 8), 1)::DOUBLE AS offer_margin_pct
FROM shared_orders
JOIN products AS anchor USING (product_id)
JOIN products AS offer ON offer.product_id = other_id
WHERE orders >= 4
  AND anchor.is_active AND anchor.category = 'Electronics' AND anchor.price > 0
  AND offer.is_active AND offer.category <> 'Electronics' AND offer.price > 0 AND offer.stock > 0
  AND (offer.price - offer.cost_price) * anchor.price > (anchor.price - anchor.cost_price) * offer.price
QUALIFY row_number() OVER (PARTITION BY anchor.product_id ORDER BY orders DESC, other_id) = 1
