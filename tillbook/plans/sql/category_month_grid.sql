-- uses: completed_lines
WITH calendar AS (
    SELECT list(DISTINCT date_trunc('month', order_date)::DATE) FROM order_headers WHERE year(order_date) >= 2026
)
SELECT month, category, round(ifnull(sum(value), 0), 2) AS revenue
FROM (SELECT unnest((FROM calendar)) AS month, category FROM (SELECT DISTINCT category FROM products))
LEFT JOIN completed_lines USING (month, category)
GROUP BY ALL
