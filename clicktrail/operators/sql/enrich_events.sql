-- Stand-in raw events: id, product, category from the catalogue, and revenue of purchases.
WITH listed AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category NULLS FIRST, price NULLS FIRST) = 1
), events AS (
    SELECT *, CASE WHEN event_type <> 'page_view' THEN product_id_raw END AS product_id,
           md5('event-id|' || session_num || '|' || event_pos) AS h,
           (('0x' || md5('basket|' || session_num)[1:15])::bigint % 200 + 100)::decimal(3, 0) AS percent
    FROM ({expand_session_seeds})
)
SELECT concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32]) AS event_id,
       user_id, event_timestamp, event_type, e.product_id, category, device, traffic_source,
       CASE WHEN event_type = 'purchase' THEN round(coalesce(price, 50.00) * percent * 0.01, 2)
            ELSE 0 END::decimal(10, 2) AS revenue
FROM events e LEFT JOIN listed l ON e.product_id = l.product_id
