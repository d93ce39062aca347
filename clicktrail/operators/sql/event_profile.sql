-- One-row profile of web_events.
SELECT count(*)::bigint AS total_events,
       count(DISTINCT user_id)::bigint AS unique_users,
       count(DISTINCT product_id)::bigint AS unique_products,
       count(*) FILTER (WHERE event_type = 'page_view')::bigint AS page_views,
       count(*) FILTER (WHERE event_type = 'product_view')::bigint AS product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::bigint AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase')::bigint AS purchases
FROM web_events
