-- uses: product_performance, recent_demand
SELECT product_id, product_name, units AS units_last_90d, revenue,
       round((100 * revenue / total)::DECIMAL(38, 8), 1)::DOUBLE AS revenue_share_pct,
       round((100 * sum(revenue) OVER () / total)::DECIMAL(38, 8), 1)::DOUBLE AS exposed_share_pct
FROM (SELECT *, nullif(sum(revenue) OVER (), 0) AS total FROM product_performance)
JOIN recent_demand USING (product_id)
WHERE is_active AND stock = 0
