-- Sessions, conversions and mean events per session for several inactivity timeouts.
WITH ev AS (
    SELECT user_id, event_timestamp, event_type,
           lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS prev_ts,
           row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS rn
    FROM web_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), t AS (SELECT unnest([5, 10, 15, 30, 60, 120]) AS timeout_minutes),
numbered AS (
    SELECT t.timeout_minutes, ev.user_id, ev.event_type,
           sum(CASE WHEN prev_ts IS NULL OR date_diff('minute', prev_ts, event_timestamp) > t.timeout_minutes
                    THEN 1 ELSE 0 END) OVER (PARTITION BY t.timeout_minutes, ev.user_id ORDER BY ev.rn) AS k
    FROM ev, t
), sessions AS (
    SELECT timeout_minutes, user_id, k, count(*) AS total_events,
           count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
    FROM numbered GROUP BY 1, 2, 3
)
SELECT t.timeout_minutes::int AS timeout_minutes, count(s.k)::bigint AS sessions,
       count(s.k) FILTER (WHERE s.converted)::bigint AS converted_sessions,
       avg(s.total_events)::double AS avg_events_per_session
FROM t LEFT JOIN sessions s ON s.timeout_minutes = t.timeout_minutes
GROUP BY 1
