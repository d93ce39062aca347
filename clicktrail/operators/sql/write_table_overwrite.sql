-- A table replaced twice with web_events holds web_events once.
SELECT * FROM web_events
