-- Per 30-minute session: timing, event counts, revenue and conversion.
SELECT session_id, user_id, session_start, session_end, duration_seconds, total_events,
       page_views, product_views, add_to_carts, purchases, session_revenue, converted
FROM ({sessionize})
