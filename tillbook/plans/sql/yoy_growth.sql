-- uses: revenue_by_month
SELECT year(this.order_month) AS yr, month(this.order_month) AS mth, this.revenue,
       earlier.revenue AS same_month_last_year,
       round((100 * this.revenue / nullif(earlier.revenue, 0) - 100)::DECIMAL(38, 8), 1)::DOUBLE AS yoy_growth_pct
FROM revenue_by_month AS this
ASOF LEFT JOIN revenue_by_month AS earlier
    ON month(this.order_month) = month(earlier.order_month) AND this.order_month > earlier.order_month
