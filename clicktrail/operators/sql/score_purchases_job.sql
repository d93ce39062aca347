-- Purchases with a product scored by the closed-form ridge coefficients (NULL revenue kept).
WITH coef AS ({fit_purchase_model_exact})
SELECT e.event_id, e.product_id, e.category, e.revenue,
       (SELECT value FROM coef WHERE term = 'intercept')
       + (SELECT value FROM coef WHERE term = 'product_id') * e.product_id
       + coalesce(w.value, 0.0) AS prediction
FROM web_events e
LEFT JOIN (SELECT category, value FROM coef WHERE term = 'category') w
    ON e.category IS NOT DISTINCT FROM w.category
WHERE e.event_type = 'purchase' AND e.product_id IS NOT NULL
