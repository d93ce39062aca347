-- Inactivity sessions (30-minute timeout, minute-boundary gap) over web_events.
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
)
SELECT
    user_id::varchar || '-' || k::varchar AS session_id,
    user_id,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    date_diff('second', min(event_timestamp), max(event_timestamp))::bigint AS duration_seconds,
    count(*)::bigint AS total_events,
    count(*) FILTER (WHERE event_type = 'page_view')::bigint AS page_views,
    count(*) FILTER (WHERE event_type = 'product_view')::bigint AS product_views,
    count(*) FILTER (WHERE event_type = 'add_to_cart')::bigint AS add_to_carts,
    count(*) FILTER (WHERE event_type = 'purchase')::bigint AS purchases,
    sum(revenue)::decimal(20,2) AS session_revenue,
    count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted,
    first(device ORDER BY event_timestamp, event_id, device NULLS FIRST, traffic_source NULLS FIRST) AS device,
    first(traffic_source ORDER BY event_timestamp, event_id, device NULLS FIRST, traffic_source NULLS FIRST) AS traffic_source
FROM numbered
GROUP BY user_id, k
