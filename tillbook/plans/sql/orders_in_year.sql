SELECT count(*) AS orders FROM order_headers WHERE year(order_date) = 2026
