-- uses: product_sales
SELECT rank, product_id, product_name, category, round(value, 2) AS revenue,
       round((100 * so_far / total)::DECIMAL(38, 8), 1)::DOUBLE AS cumulative_revenue_pct,
       round((100 * rank / max(rank) OVER ())::DECIMAL(38, 8), 1)::DOUBLE AS cumulative_product_pct,
       if(5 * so_far <= 4 * total, 'CORE 80%', 'LONG TAIL') AS pareto_band
FROM (
    SELECT *, row_number() OVER (ORDER BY value DESC, product_id) AS rank,
           sum(value) OVER (ORDER BY value DESC) AS so_far, nullif(sum(value) OVER (), 0) AS total
    FROM product_sales
)
