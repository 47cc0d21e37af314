-- uses: product_pareto
SELECT count(*) AS selling_products, count(nullif(pareto_band, 'LONG TAIL')) AS core_products,
       round((100 * core_products / nullif(selling_products, 0))::DECIMAL(38, 8), 1)::DOUBLE AS core_products_pct
FROM product_pareto
