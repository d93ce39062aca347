-- Stand-in visit bursts in the 30 days before 2026-12-01, one for every 8.5 rows of web_events.
WITH sizes AS (
    SELECT greatest(1, round(count(*) / 8.5))::bigint AS bursts, greatest(1, count(DISTINCT user_id)) AS users
    FROM web_events
), visits AS (
    SELECT unnest(range(bursts)) AS session_num, users FROM sizes
), hashed AS (
    SELECT session_num, users, md5('visit|' || session_num) AS h FROM visits
), drawn AS (
    SELECT session_num,
           ('0x' || h[1:10])::bigint % users + 1 AS user_id,
           ('0x' || h[11:20])::bigint % 2592000 AS seconds_before,
           ('0x' || h[21:24])::int % 8 + 5 AS session_length,
           ('0x' || h[25:28])::int % 100 AS device_percent,
           ('0x' || h[29:32])::int % 100 AS source_percent
    FROM hashed
)
SELECT session_num, user_id,
       TIMESTAMP '2026-12-01 00:00:00' - to_seconds(seconds_before) AS session_start_ts,
       session_length,
       CASE WHEN device_percent < 50 THEN 'desktop' WHEN device_percent < 80 THEN 'mobile' ELSE 'tablet' END AS device,
       CASE WHEN source_percent < 20 THEN 'direct' WHEN source_percent < 40 THEN 'email'
            WHEN source_percent < 70 THEN 'paid_search' WHEN source_percent < 90 THEN 'organic'
            ELSE 'social' END AS traffic_source,
       (('0x' || md5('favourite|' || user_id)[1:15])::bigint % 10)::int AS user_primary_cat
FROM drawn
