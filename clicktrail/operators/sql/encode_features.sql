-- One-hot category (levels in binary order, NULL level last) followed by product_id.
WITH t AS ({purchase_training_set}),
lv AS (SELECT category, (row_number() OVER (ORDER BY category NULLS LAST) - 1) AS idx
       FROM (SELECT DISTINCT category FROM t)),
n AS (SELECT count(*) AS levels FROM lv)
SELECT t.product_id, t.category, t.revenue,
       list_concat(list_transform(range(n.levels), lambda i: CASE WHEN i = lv.idx THEN 1.0 ELSE 0.0 END)::double[],
                   [t.product_id::double]) AS features
FROM t LEFT JOIN lv ON t.category IS NOT DISTINCT FROM lv.category, n
