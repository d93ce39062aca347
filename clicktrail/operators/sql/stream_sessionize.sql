-- Sessions over the events accepted from the feed alone.
WITH web_events AS (SELECT * EXCLUDE (feed_offset) FROM ({ingest_event_feed}))
SELECT * FROM ({sessionize})
