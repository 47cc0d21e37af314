-- uses: completed_lines
SELECT round(ifnull(sum(value), 0), 2) AS revenue, round(ifnull(sum(discounted), 0), 2) AS discounted_revenue,
       round((100 * sum(discounted) / nullif(sum(value), 0))::DECIMAL(38, 8), 1)::DOUBLE AS discounted_share_pct,
       round(ifnull(sum(given_away), 0), 2) AS discount_given
FROM (SELECT *, if(discount_pct > 0, value, 0) AS discounted FROM completed_lines)
