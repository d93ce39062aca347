-- Valid feed events not yet in web_events, one per event id (lowest feed offset).
WITH v AS (
    SELECT * FROM ({feed_parsed}) fp
    WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM web_events w WHERE w.event_id = fp.event_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY feed_offset) AS rn FROM v
)
SELECT event_id, user_id, event_timestamp, event_type, product_id, category, device, traffic_source,
       revenue, received_at, feed_offset
FROM ranked WHERE rn = 1
