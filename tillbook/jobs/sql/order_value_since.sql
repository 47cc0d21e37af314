SELECT count(*) AS orders, ifnull(sum(total_amount), 0) AS total_amount FROM order_headers WHERE year(order_date) >= 2026
