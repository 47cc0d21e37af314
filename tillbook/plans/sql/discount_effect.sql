-- uses: completed_lines
WITH centred AS (
    SELECT category, discount_pct, quantity,
           discount_pct - avg(discount_pct) OVER same_product AS discount_offset,
           quantity - avg(quantity) OVER same_product AS quantity_offset,
           discount_pct > min(discount_pct) OVER same_product AS varies
    FROM completed_lines
    WINDOW same_product AS (PARTITION BY product_id)
)
SELECT category, count(*) AS order_lines,
       if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS pooled_slope,
       if(bool_or(varies), regr_slope(quantity_offset, discount_offset), NULL) AS within_product_slope
FROM centred
GROUP BY category
