-- uses: counting_status_updates
WITH changes AS (FROM counting_status_updates WHERE old_status <> new_status)
SELECT shipped.order_id, shipped.channel, shipped.changed_at AS shipped_at,
       (shipped.changed_at AT TIME ZONE 'UTC')::DATE - shipped.order_date AS days_to_ship,
       completed.changed_at AS completed_at,
       (epoch_us(completed.changed_at) - epoch_us(shipped.changed_at)) // 1000000 AS seconds_in_transit
FROM (FROM changes WHERE new_status = 'SHIPPED' QUALIFY turn = min(turn) OVER (PARTITION BY order_id)) AS shipped
ASOF LEFT JOIN (FROM changes WHERE new_status = 'COMPLETED') AS completed
    ON shipped.order_id = completed.order_id AND shipped.turn < completed.turn
