-- uses: completed_lines
SELECT category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
       round(sum(value), 2) AS revenue, sum(cost) AS cost_of_goods, round(sum(value - cost), 2) AS gross_profit,
       round((100 * sum(value - cost) / nullif(sum(value), 0))::DECIMAL(38, 8), 1)::DOUBLE AS gross_margin_pct
FROM (SELECT *, cost_price * quantity AS cost FROM completed_lines)
GROUP BY ALL
