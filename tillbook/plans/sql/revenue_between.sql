-- uses: revenue_by_month
SELECT order_month AS month, orders, revenue, avg_order_value AS avg_order
FROM revenue_by_month
WHERE order_month BETWEEN DATE '2026-01-01' AND DATE '2026-08-01'
