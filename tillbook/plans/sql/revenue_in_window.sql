-- uses: completed_orders
SELECT count(*) AS orders, sum(total_amount) AS revenue
FROM completed_orders
WHERE month BETWEEN DATE '2026-01-01' AND DATE '2026-06-01'
