-- Funnel over 30-minute sessions by first-touch traffic source and device.
WITH c AS (
    SELECT traffic_source, device, count(*) AS total_sessions,
           count(*) FILTER (WHERE page_views > 0) AS page_view,
           count(*) FILTER (WHERE product_views > 0) AS product_view,
           count(*) FILTER (WHERE add_to_carts > 0) AS add_to_cart,
           count(*) FILTER (WHERE purchases > 0) AS purchase
    FROM ({sessionize}) GROUP BY 1, 2
), steps AS (
    SELECT traffic_source, device, total_sessions, 'page_view' AS step, 0 AS step_order,
           page_view AS sessions, page_view AS previous FROM c
    UNION ALL SELECT traffic_source, device, total_sessions, 'product_view', 1, product_view, page_view FROM c
    UNION ALL SELECT traffic_source, device, total_sessions, 'add_to_cart', 2, add_to_cart, product_view FROM c
    UNION ALL SELECT traffic_source, device, total_sessions, 'purchase', 3, purchase, add_to_cart FROM c
)
SELECT traffic_source, device, step, sessions::bigint AS sessions,
       round((sessions / total_sessions * 100)::varchar::decimal(38,18), 2)::double AS conversion_rate,
       round(((1 - sessions / nullif(previous, 0)) * 100)::varchar::decimal(38,18), 2)::double AS drop_off_pct,
       step_order::int AS step_order
FROM steps
