-- uses: recent_demand
SELECT product_id, product_name, category, stock, ifnull(units, 0) AS units_last_90d,
       round((ifnull(units, 0) / 13)::DECIMAL(38, 8), 2)::DOUBLE AS units_per_week,
       round(cover::DECIMAL(38, 8), 1)::DOUBLE AS weeks_of_cover,
       CASE WHEN units IS NULL THEN 'NO RECENT DEMAND' WHEN stock = 0 THEN 'STOCKOUT - reorder now'
            WHEN cover < 4 THEN 'REORDER' WHEN cover < 12 THEN 'MONITOR' ELSE 'SUFFICIENT' END AS action
FROM (SELECT *, 13 * stock::BIGINT / units AS cover FROM products LEFT JOIN recent_demand USING (product_id))
WHERE is_active
