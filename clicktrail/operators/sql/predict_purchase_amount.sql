-- Training rows scored with the closed-form ridge coefficients.
WITH coef AS ({fit_purchase_model_exact}),
t AS ({purchase_training_set})
SELECT t.product_id, t.category, t.revenue,
       (SELECT value FROM coef WHERE term = 'intercept')
       + (SELECT value FROM coef WHERE term = 'product_id') * t.product_id
       + coalesce(w.value, 0.0) AS prediction
FROM t LEFT JOIN (SELECT category, value FROM coef WHERE term = 'category') w
    ON t.category IS NOT DISTINCT FROM w.category
