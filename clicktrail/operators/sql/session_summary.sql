-- One-row summary of the 30-minute sessions.
WITH sessions AS ({sessionize})
SELECT count(*)::bigint AS total_sessions,
       count_if(converted)::bigint AS converted_sessions,
       round(avg(duration_seconds)::decimal(38,10), 1)::double AS avg_duration_sec,
       round(avg(total_events)::decimal(38,10), 1)::double AS avg_events_per_session
FROM sessions
