-- Purchases with product and revenue as model training rows.
SELECT product_id, category, revenue::double AS revenue
FROM web_events
WHERE event_type = 'purchase' AND product_id IS NOT NULL AND revenue IS NOT NULL
