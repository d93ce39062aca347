-- Users per product and their share of all users with an interaction (NULL user counted once).
WITH i AS ({user_products}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id FROM i))
SELECT product_id, count(DISTINCT user_id)::bigint AS user_count,
       count(DISTINCT user_id) / any_value(n.n) AS support
FROM i, n
GROUP BY product_id
