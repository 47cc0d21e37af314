-- uses: product_performance
SELECT product_id, product_name, category, revenue, gross_profit,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 2)::DOUBLE AS revenue_share_pct,
       round((100 * gross_profit / nullif(sum(gross_profit) OVER (), 0))::DECIMAL(38, 8), 2)::DOUBLE AS profit_share_pct
FROM product_performance
WHERE units_sold > 0
