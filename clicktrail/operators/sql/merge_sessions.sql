-- Sessions over web_events plus the events accepted from the feed.
WITH web_events AS (
    SELECT * FROM main.web_events
    UNION ALL
    SELECT * EXCLUDE (feed_offset) FROM ({ingest_event_feed})
)
SELECT * FROM ({sessionize})
