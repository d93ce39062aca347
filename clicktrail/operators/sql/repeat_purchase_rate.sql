-- Buyers and buyers purchasing again within 30 days of their first purchase, by its category.
WITH b AS (
    SELECT * FROM web_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
), f AS (
    SELECT user_id, event_timestamp AS first_ts, category AS first_category
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id) AS rn FROM b)
    WHERE rn = 1
), u AS (
    SELECT f.user_id, f.first_category,
           count(DISTINCT b.event_id) FILTER (WHERE b.event_timestamp >= f.first_ts
                              AND b.event_timestamp <= f.first_ts + INTERVAL 30 DAY) > 1 AS repeated
    FROM f JOIN b ON b.user_id = f.user_id
    GROUP BY 1, 2
)
SELECT first_category AS category, count(*)::bigint AS buyers,
       count(*) FILTER (WHERE repeated)::bigint AS repeat_buyers,
       round((count(*) FILTER (WHERE repeated) / count(*) * 100)::varchar::decimal(38, 18), 2)::double
           AS repeat_rate
FROM u GROUP BY 1
