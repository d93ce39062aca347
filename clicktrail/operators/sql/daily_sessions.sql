-- Per calendar day of session start: sessions, conversions, users, revenue, mean duration.
SELECT session_start::date AS session_date,
       count(*)::bigint AS sessions,
       count(*) FILTER (WHERE converted)::bigint AS converted_sessions,
       count(DISTINCT user_id)::bigint AS users,
       sum(session_revenue)::decimal(30,2) AS revenue,
       avg(duration_seconds)::double AS avg_duration_sec
FROM ({sessionize})
GROUP BY 1
