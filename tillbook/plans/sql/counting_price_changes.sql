SELECT *, (changed_at AT TIME ZONE 'UTC')::DATE AS valid_from
FROM (SELECT DISTINCT * FROM price_changes) JOIN products USING (product_id)
WHERE new_price > 0 AND new_price >= cost_price AND changed_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
