-- Histogram of minute-boundary gaps between a user's consecutive events.
WITH ordered AS (
    SELECT date_diff('minute', lag(event_timestamp) OVER (
               PARTITION BY user_id ORDER BY event_timestamp, event_id), event_timestamp) AS gap
    FROM web_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT gap::bigint AS gap_minutes, count(*)::bigint AS pairs FROM ordered WHERE gap IS NOT NULL GROUP BY 1
