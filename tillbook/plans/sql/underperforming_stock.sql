-- uses: product_performance
SELECT product_id, product_name, category, price, stock, is_active, units_sold, revenue, last_sold_on,
       cost_price * stock AS capital_tied_up,
       if(units_sold = 0, 'NEVER SOLD',
          if(last_sold_on < DATE '2026-03-08', 'STALE - no sale in 6 months', 'LOW VELOCITY')) AS flag
FROM product_performance
WHERE units_sold < 25
