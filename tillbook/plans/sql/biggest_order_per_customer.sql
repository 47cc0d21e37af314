-- uses: buyers
SELECT customer_id, name, biggest_order, orders AS completed_orders FROM buyers
