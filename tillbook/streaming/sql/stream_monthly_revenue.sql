-- uses: revenue_by_month
SELECT * FROM revenue_by_month
