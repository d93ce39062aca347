-- Funnel steps in order of first occurrence per 30-minute session, counted per path.
WITH ev AS (
    SELECT * FROM web_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), ordered AS (
    SELECT *, lag(event_timestamp) OVER w AS prev_ts
    FROM ev
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id,
                 device NULLS FIRST, traffic_source NULLS FIRST)
), numbered AS (
    SELECT *, sum(CASE WHEN prev_ts IS NULL OR date_diff('minute', prev_ts, event_timestamp) > 30
                       THEN 1 ELSE 0 END) OVER w AS k,
           strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f') || event_id AS pos_key
    FROM ordered
    WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id,
                 device NULLS FIRST, traffic_source NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), firsts AS (
    SELECT user_id, k,
           min(pos_key) FILTER (WHERE event_type = 'page_view') AS pv,
           min(pos_key) FILTER (WHERE event_type = 'product_view') AS pr,
           min(pos_key) FILTER (WHERE event_type = 'add_to_cart') AS ac,
           min(pos_key) FILTER (WHERE event_type = 'purchase') AS pu
    FROM numbered GROUP BY 1, 2
), paths AS (
    SELECT array_to_string(list_transform(list_sort(list_filter(
               [{'pos': pv, 'step': 'page_view'}, {'pos': pr, 'step': 'product_view'},
                {'pos': ac, 'step': 'add_to_cart'}, {'pos': pu, 'step': 'purchase'}],
               lambda x: x.pos IS NOT NULL)), lambda x: x.step), '>') AS path,
           pu IS NOT NULL AS converted
    FROM firsts
)
SELECT path, count(*)::bigint AS sessions, count(*) FILTER (WHERE converted)::bigint AS converted_sessions,
       round((count(*) / (SELECT count(*) FROM paths) * 100)::varchar::decimal(38, 18), 2)::double AS share_pct
FROM paths GROUP BY 1
