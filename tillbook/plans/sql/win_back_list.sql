-- uses: rfm_segments
SELECT customer_id, customers.name, email, phone, segment, recency_days, monetary,
       row_number() OVER (ORDER BY monetary DESC, customer_id) AS call_order
FROM rfm_segments JOIN customers USING (customer_id)
WHERE r_score <= 2 AND greatest(f_score, m_score) >= 4
