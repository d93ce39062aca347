-- Distinct product interactions per user (views, cart adds, purchases).
SELECT DISTINCT user_id, product_id, category
FROM web_events
WHERE event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NOT NULL
