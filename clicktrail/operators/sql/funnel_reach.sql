-- One row per funnel visit (user, source, device, day) with a 0/1 flag per step.
SELECT user_id, traffic_source, device, event_timestamp::date AS event_date,
       max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END)::int AS reached_page_view,
       max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END)::int AS reached_product_view,
       max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END)::int AS reached_add_to_cart,
       max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::int AS reached_purchase
FROM web_events
GROUP BY 1, 2, 3, 4
