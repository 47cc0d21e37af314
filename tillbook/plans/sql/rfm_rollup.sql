-- uses: rfm_segments
SELECT *,
       round((revenue / customers)::DECIMAL(38, 8), 2) AS avg_lifetime_value,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 8), 1)::DOUBLE AS revenue_share_pct
FROM (
    SELECT segment, count(*) AS customers, round(avg(recency_days)::DECIMAL(38, 8))::DOUBLE AS avg_recency_days,
           round(avg(frequency)::DECIMAL(38, 8), 1)::DOUBLE AS avg_orders, sum(monetary) AS revenue
    FROM rfm_segments
    GROUP BY ALL
)
