-- Distinct viewers, cart users and buyers per product, and buyers over viewers in percent.
WITH a AS (
    SELECT product_id, user_id,
           max((event_type = 'product_view')::int) AS viewed,
           max((event_type = 'add_to_cart')::int) AS carted,
           max((event_type = 'purchase')::int) AS bought
    FROM web_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
      AND event_type IN ('product_view', 'add_to_cart', 'purchase')
    GROUP BY 1, 2
)
SELECT product_id, sum(viewed)::bigint AS viewers, sum(carted)::bigint AS cart_users,
       sum(bought)::bigint AS buyers,
       round((sum(bought) / nullif(sum(viewed), 0) * 100)::varchar::decimal(38, 18), 2)::double
           AS view_to_purchase_pct
FROM a GROUP BY 1
