-- Per user: sessions, converting sessions, events, revenue, first start and last end.
SELECT user_id,
       count(*)::bigint AS sessions,
       count(*) FILTER (WHERE converted)::bigint AS converted_sessions,
       sum(total_events)::bigint AS total_events,
       sum(session_revenue)::decimal(30,2) AS revenue,
       min(session_start) AS first_session_start,
       max(session_end) AS last_session_end
FROM ({sessionize})
GROUP BY 1
