SELECT * EXCLUDE (stock, is_active), price - cost_price AS margin_value,
       round((100 * margin_value / nullif(price, 0))::DECIMAL(38, 8), 1)::DOUBLE AS margin_pct,
       CASE WHEN stock = 0 THEN 'OUT_OF_STOCK' WHEN stock < 20 THEN 'LOW' WHEN stock < 100 THEN 'HEALTHY'
            ELSE 'OVERSTOCKED' END AS stock_band
FROM products
WHERE category IN ('Electronics', 'Home & Kitchen') AND is_active
