-- Row-level quality report on web_events (brute force with row numbering).
WITH numbered AS (
    SELECT *,
           min(received_at) OVER (PARTITION BY event_id) AS first_arrival,
           row_number() OVER (PARTITION BY event_id, user_id, event_timestamp, event_type, product_id,
                              category, device, traffic_source, revenue, received_at) AS copy_no
    FROM web_events
), tagged AS (
    SELECT event_id, received_at, list_sort(list_filter([
        CASE WHEN user_id IS NULL THEN 'no_user' END,
        CASE WHEN event_timestamp IS NULL THEN 'no_time' END,
        CASE WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'product_view', 'add_to_cart',
             'purchase', 'error', 'search', 'remove_from_cart') THEN 'unknown_type' END,
        CASE WHEN event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL
             THEN 'no_product' END,
        CASE WHEN event_type = 'purchase' AND revenue IS NULL THEN 'no_revenue' END,
        CASE WHEN received_at > first_arrival OR copy_no > 1 THEN 'repeat' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM numbered
)
SELECT event_id, received_at, reasons FROM tagged WHERE len(reasons) > 0
