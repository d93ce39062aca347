-- The cleaned events that are not quarantined.
SELECT event_id, user_id, event_timestamp, event_type, product_id, category, device, traffic_source, revenue, received_at
FROM ({clean_events_checked}) WHERE reason IS NULL
