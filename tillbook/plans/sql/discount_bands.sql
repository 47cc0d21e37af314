-- uses: completed_lines
SELECT CASE WHEN discount_pct = 0 THEN '0% (full price)'
            WHEN discount_pct <= 0.05 THEN '1-5%'
            WHEN discount_pct <= 0.10 THEN '6-10%'
            WHEN discount_pct <= 0.15 THEN '11-15%'
            ELSE '16%+' END AS discount_band,
       count(*) AS order_lines, sum(quantity)::BIGINT AS units_sold,
       round(avg(quantity)::DECIMAL(38, 8), 2)::DOUBLE AS avg_units_per_line,
       round(sum(value), 2) AS revenue, round(sum(given_away), 2) AS discount_given,
       round((100 - 100 * sum(cost_price * quantity) / nullif(sum(value), 0))::DECIMAL(38, 8), 1)::DOUBLE
           AS gross_margin_pct
FROM completed_lines
GROUP BY ALL
