-- Every sessionable event with its previous event time, new-session flag and session id.
WITH ev AS (
    SELECT * FROM web_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), ordered AS (
    SELECT *, lag(event_timestamp) OVER w AS prev_event_ts
    FROM ev
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id,
                 device NULLS FIRST, traffic_source NULLS FIRST)
), flagged AS (
    SELECT *, (CASE WHEN prev_event_ts IS NULL
                      OR date_diff('minute', prev_event_ts, event_timestamp) > 30
                    THEN 1 ELSE 0 END)::int AS is_new_session
    FROM ordered
)
SELECT event_id, user_id, event_timestamp, prev_event_ts, is_new_session,
       user_id::varchar || '-' || sum(is_new_session) OVER (
           PARTITION BY user_id ORDER BY event_timestamp, event_id,
           device NULLS FIRST, traffic_source NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::varchar AS session_id
FROM flagged
