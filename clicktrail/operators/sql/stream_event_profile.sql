-- Profile of the events accepted from the feed.
WITH web_events AS (SELECT * EXCLUDE (feed_offset) FROM ({ingest_event_feed}))
SELECT * FROM ({event_profile})
