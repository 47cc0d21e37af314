-- uses: product_sales
SELECT category, row_number() OVER (peers ORDER BY value DESC, product_id) AS rank_in_category,
       product_id, product_name, units_sold AS units, round(value, 2) AS revenue,
       round((100 * value / nullif(sum(value) OVER peers, 0))::DECIMAL(38, 8), 1)::DOUBLE AS pct_of_category
FROM product_sales
WINDOW peers AS (PARTITION BY category)
QUALIFY rank_in_category <= 3
