-- The streamed feed ends with exactly the rows of batch ingestion.
SELECT * FROM ({ingest_event_feed})
