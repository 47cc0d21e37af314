-- uses: product_sales
SELECT product_id, product_name, category, units_sold, round(value, 2) AS revenue, stock
FROM product_sales
WHERE units_sold < 30
