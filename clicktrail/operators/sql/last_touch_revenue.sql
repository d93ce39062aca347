-- Sessions, conversions and revenue per last-touch traffic source and device (30-minute sessions).
WITH ev AS (
    SELECT * FROM web_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), ordered AS (
    SELECT *, lag(event_timestamp) OVER w AS prev_ts
    FROM ev
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id,
                 device NULLS FIRST, traffic_source NULLS FIRST)
), numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR date_diff('minute', prev_ts, event_timestamp) > 30
                       THEN 1 ELSE 0 END) OVER w AS k
    FROM ordered
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id,
                 device NULLS FIRST, traffic_source NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
    SELECT user_id, k,
           count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted,
           sum(revenue) AS revenue,
           first(device ORDER BY event_timestamp DESC, event_id DESC, device DESC NULLS LAST,
                 traffic_source DESC NULLS LAST) AS device,
           first(traffic_source ORDER BY event_timestamp DESC, event_id DESC, device DESC NULLS LAST,
                 traffic_source DESC NULLS LAST) AS traffic_source
    FROM numbered GROUP BY 1, 2
)
SELECT traffic_source, device, count(*)::bigint AS sessions,
       count(*) FILTER (WHERE converted)::bigint AS converted_sessions,
       sum(revenue)::decimal(30,2) AS revenue,
       round((count(*) FILTER (WHERE converted) / count(*) * 100)::varchar::decimal(38,18), 2)::double
           AS conversion_rate
FROM s GROUP BY 1, 2
