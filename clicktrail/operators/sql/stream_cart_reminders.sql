-- Sessions over the accepted feed events whose last cart event of some product is an add_to_cart.
WITH web_events AS (SELECT * EXCLUDE (feed_offset) FROM ({ingest_event_feed})),
tagged AS ({assign_sessions}),
ends AS (SELECT session_id, user_id, max(event_timestamp) AS session_end FROM tagged GROUP BY ALL),
last AS (
    SELECT t.session_id, e.product_id, arg_max(e.event_type, (e.event_timestamp, e.event_id)) AS event_type
    FROM tagged t JOIN web_events e USING (event_id)
    WHERE e.product_id IS NOT NULL AND e.event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
    GROUP BY ALL
)
SELECT session_id, user_id, session_end, list(product_id ORDER BY product_id) AS products
FROM last JOIN ends USING (session_id) WHERE event_type = 'add_to_cart'
GROUP BY ALL
