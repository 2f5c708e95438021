-- One row per patient and measured feature.
SELECT patient_id, target_binary, feature_name, try_cast(feature_value AS DECIMAL(18, 4)) AS x
FROM {{feature_values}}
WHERE feature_name IN ('age', 'trestbps', 'chol', 'thalach', 'oldpeak', 'ca')
