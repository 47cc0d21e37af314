-- uses: product_performance
SELECT * EXCLUDE (price, cost_price, stock, is_active)
FROM product_performance
WHERE units_sold > 0
QUALIFY row_number() OVER (ORDER BY revenue DESC, product_id) <= 15
