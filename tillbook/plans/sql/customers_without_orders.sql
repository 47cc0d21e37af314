SELECT customer_id, name, city, signup_date, DATE '2026-09-04' - signup_date AS days_since_signup
FROM customers ANTI JOIN order_headers USING (customer_id)
