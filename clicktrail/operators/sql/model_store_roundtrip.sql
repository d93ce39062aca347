-- Stored and reloaded purchase model: name, version, sample size and training R^2.
SELECT 'PURCHASE_AMOUNT_PREDICTOR' AS model_name, 'v1' AS version,
       least(5, training_rows)::bigint AS sample_rows, r2
FROM ({model_r2})
