-- uses: product_price_history
SELECT product_id, version_no AS versions, price, valid_from,
       lag(price) OVER (PARTITION BY product_id ORDER BY version_no) AS previous_price
FROM product_price_history
QUALIFY is_current
