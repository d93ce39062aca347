-- R^2 of the closed-form ridge model on its training rows, rounded half up to 6 decimals.
WITH coef AS ({fit_purchase_model_exact}),
t AS ({purchase_training_set}),
p AS (
    SELECT t.revenue,
           (SELECT value FROM coef WHERE term = 'intercept')
           + (SELECT value FROM coef WHERE term = 'product_id') * t.product_id
           + coalesce(w.value, 0.0) AS prediction
    FROM t LEFT JOIN (SELECT category, value FROM coef WHERE term = 'category') w
        ON t.category IS NOT DISTINCT FROM w.category
)
SELECT count(*)::bigint AS training_rows,
       CASE WHEN min(revenue) = max(revenue) THEN NULL
            ELSE 1 - sum((revenue - prediction) ^ 2) / sum((revenue - (SELECT avg(revenue) FROM p)) ^ 2) END AS r2
FROM p
