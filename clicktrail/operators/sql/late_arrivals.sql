-- Per arrival day: rows, late rows (over an hour), early rows and the worst lateness in seconds.
WITH t AS (
    SELECT received_at::date AS arrival_date,
           epoch_us(received_at) - epoch_us(event_timestamp) AS late_us
    FROM web_events WHERE event_timestamp IS NOT NULL
)
SELECT arrival_date, count(*)::bigint AS rows,
       count(*) FILTER (WHERE late_us > 3600000000)::bigint AS late_rows,
       count(*) FILTER (WHERE late_us < 0)::bigint AS early_rows,
       max(floor(late_us / 1000000))::bigint AS max_lateness_seconds
FROM t GROUP BY 1
