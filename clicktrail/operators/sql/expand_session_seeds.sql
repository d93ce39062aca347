-- The events of each stand-in burst: time, type and candidate product.
WITH catalogue AS (
    SELECT greatest(10, count(DISTINCT product_id)) AS n FROM products
), events AS (
    SELECT *, unnest(range(1, session_length + 1))::int AS event_pos FROM ({generate_session_seeds})
), hashed AS (
    SELECT *, md5('event|' || session_num || '|' || event_pos) AS h FROM events
), drawn AS (
    SELECT *, ('0x' || h[1:6])::int % 110 + 10 AS pace, ('0x' || h[7:12])::int % 100 AS type_percent,
           ('0x' || h[13:18])::int % 100 AS block_percent, ('0x' || h[19:30])::bigint AS product_draw
    FROM hashed
)
SELECT session_num, event_pos, user_id,
       session_start_ts + to_seconds((event_pos - 1) * pace) AS event_timestamp,
       CASE WHEN type_percent < 40 THEN 'page_view' WHEN type_percent < 70 THEN 'product_view'
            WHEN type_percent < 90 THEN 'add_to_cart' ELSE 'purchase' END AS event_type,
       CASE WHEN block_percent < 95 THEN user_primary_cat * (n // 10) + product_draw % (n // 10)
            ELSE product_draw % n END + 1 AS product_id_raw,
       device, traffic_source
FROM drawn, catalogue
