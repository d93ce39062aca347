-- One row per event id: earliest arrival, ties broken by the row's values (NULL first).
SELECT event_id, user_id, event_timestamp, event_type, product_id, category, device, traffic_source,
       revenue, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST,
        event_timestamp NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
        category NULLS FIRST, device NULLS FIRST, traffic_source NULLS FIRST, revenue NULLS FIRST) AS rn
    FROM web_events
) WHERE rn = 1
