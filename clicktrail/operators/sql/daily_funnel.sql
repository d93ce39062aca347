-- Funnel rows per calendar day, traffic source, device and step.
WITH c AS (
    SELECT event_date, traffic_source, device, count(*) AS total_sessions,
           sum(reached_page_view) AS page_view, sum(reached_product_view) AS product_view,
           sum(reached_add_to_cart) AS add_to_cart, sum(reached_purchase) AS purchase
    FROM ({funnel_reach}) GROUP BY 1, 2, 3
), steps AS (
    SELECT event_date, traffic_source, device, total_sessions, 'page_view' AS step, 0 AS step_order,
           page_view AS sessions, page_view AS previous FROM c
    UNION ALL SELECT event_date, traffic_source, device, total_sessions, 'product_view', 1, product_view, page_view FROM c
    UNION ALL SELECT event_date, traffic_source, device, total_sessions, 'add_to_cart', 2, add_to_cart, product_view FROM c
    UNION ALL SELECT event_date, traffic_source, device, total_sessions, 'purchase', 3, purchase, add_to_cart FROM c
)
SELECT event_date, traffic_source, device, step, sessions::bigint AS sessions,
       round((sessions / total_sessions * 100)::varchar::decimal(38,18), 2)::double AS conversion_rate,
       round(((1 - sessions / nullif(previous, 0)) * 100)::varchar::decimal(38,18), 2)::double AS drop_off_pct,
       step_order::int AS step_order
FROM steps
