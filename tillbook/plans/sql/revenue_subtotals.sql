-- uses: completed_lines
SELECT 0 AS total_level, strftime(order_date, '%Y') AS year, category,
       count(DISTINCT order_id) AS orders, round(sum(value), 2) AS revenue
FROM completed_lines GROUP BY ALL
UNION ALL
SELECT 1, strftime(order_date, '%Y'), 'ALL CATEGORIES', count(DISTINCT order_id), round(sum(value), 2)
FROM completed_lines GROUP BY ALL
UNION ALL
SELECT 2, 'ALL YEARS', 'ALL CATEGORIES', count(DISTINCT order_id), round(sum(value), 2)
FROM completed_lines
