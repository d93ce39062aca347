-- One cleaned row per event id, with the first reason to quarantine it.
WITH known AS (
    SELECT product_id, min(category) AS listed FROM products GROUP BY product_id HAVING count(DISTINCT category) = 1
), cleaned AS (
    SELECT d.* REPLACE (trim(lower(event_type), E' \t\r\n') AS event_type, coalesce(category, listed) AS category)
    FROM ({dedupe_events}) d LEFT JOIN known USING (product_id)
)
SELECT *, CASE
    WHEN event_timestamp IS NULL THEN 'no_time'
    WHEN event_timestamp > received_at + INTERVAL 30 DAY OR event_timestamp < received_at - INTERVAL 30 DAY THEN 'wrong_clock'
    WHEN coalesce(event_type NOT IN ('page_view', 'product_view', 'add_to_cart', 'purchase', 'error', 'search',
                                     'remove_from_cart'), true) THEN 'unknown_type'
END AS reason
FROM cleaned
