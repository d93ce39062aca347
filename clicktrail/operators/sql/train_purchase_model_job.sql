-- The training job's report: model name, version, training rows and R^2.
SELECT 'PURCHASE_AMOUNT_PREDICTOR' AS model_name, 'v1' AS version, training_rows, r2
FROM ({model_r2})
