-- uses: completed_lines
SELECT product_id, product_name, category, stock, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT order_id) AS orders, sum(value) AS value, avg(discount_pct) AS mean_discount
FROM completed_lines
GROUP BY ALL
