-- A table written with the early events and appended with the rest holds web_events.
SELECT * FROM web_events
