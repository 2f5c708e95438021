-- The feature values of the patients in the latest linear run, with their stored fold.
SELECT patient_id, fold, feature_name, feature_value, try_cast(feature_value AS DOUBLE) AS x
FROM {{feature_values}}
JOIN {{current_predictions}} USING (patient_id)
JOIN {{latest_runs}} USING (model_run_id)
WHERE model_type = 'logistic_regression'
