-- Category pairs shared by users, with lift over category baskets.
WITH b AS (
    SELECT DISTINCT user_id, category FROM web_events
    WHERE event_type IN ('product_view', 'add_to_cart', 'purchase')
      AND user_id IS NOT NULL AND category IS NOT NULL
), n AS (SELECT count(DISTINCT user_id)::double AS n FROM b),
s AS (SELECT category, count(*) AS n FROM b GROUP BY 1),
c AS (
    SELECT x.category AS category_a, y.category AS category_b, count(*)::bigint AS co_occurrence_count
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.category < y.category
    GROUP BY 1, 2
)
SELECT c.category_a, c.category_b, c.co_occurrence_count,
       round(((c.co_occurrence_count / n.n) / ((sa.n / n.n) * (sb.n / n.n)))::varchar::decimal(38,18), 2)::double AS lift
FROM c JOIN s sa ON sa.category = c.category_a JOIN s sb ON sb.category = c.category_b, n
