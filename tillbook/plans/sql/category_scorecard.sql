-- uses: product_performance
SELECT *,
       round((100 * gross_profit / nullif(revenue, 0))::DECIMAL(38, 8), 1)::DOUBLE AS gross_margin_pct,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 1)::DOUBLE AS revenue_share_pct
FROM (
    SELECT category, count(*) AS products, count_if(units_sold > 0)::BIGINT AS products_with_sales,
           sum(units_sold)::BIGINT AS units_sold, sum(revenue) AS revenue, sum(gross_profit) AS gross_profit
    FROM product_performance
    GROUP BY ALL
)
