-- uses: product_sales
SELECT product_id, product_name, category, units_sold, orders, round(value, 2) AS revenue,
       round((100 * mean_discount)::DECIMAL(38, 8), 1)::DOUBLE AS avg_discount_pct
FROM product_sales
QUALIFY row_number() OVER (ORDER BY revenue DESC, product_id) <= 10
