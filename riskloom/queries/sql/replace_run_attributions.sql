-- The contributions after the recomputed runs were replaced.
WITH recomputed AS (
    SELECT *, try_cast(round_even(round(contribution * 1000000, 7), 0) / 1000000 AS DECIMAL(10, 6)) AS shap_value
    FROM (SELECT DISTINCT * FROM recomputed_attributions) UNPIVOT (
        contribution FOR feature_name IN (age, trestbps, chol, thalach, oldpeak, ca, fbs, exang, sex, cp, restecg,
            slope, thal)
    )
)
SELECT model_run_id, patient_id, feature_name, coalesce(feature_value, '') AS feature_value, shap_value, true AS is_new
FROM recomputed LEFT JOIN {{feature_values}} USING (patient_id, feature_name)
WHERE shap_value IS NOT NULL
UNION ALL
SELECT model_run_id, patient_id, feature_name, feature_value, shap_value, false
FROM patient_attributions ANTI JOIN recomputed_attributions USING (model_run_id)
