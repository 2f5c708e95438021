-- The latest runs' contributions with rank and colour.
WITH codes AS (
    SELECT feature_name, feature_value,
           row_number() OVER (PARTITION BY feature_name ORDER BY min(patient_id)) - 1 AS code
    FROM {{feature_values}}
    GROUP BY feature_name, feature_value
), points AS (
    SELECT shap_id, model_type, patient_id, feature_name, shap_value,
           coalesce(try_cast(feature_value AS DOUBLE), code) AS color_value,
           round(avg(abs(shap_value)) OVER (PARTITION BY model_type, feature_name), 12) AS size
    FROM (SELECT * EXCLUDE (feature_value) FROM patient_attributions)
    JOIN {{latest_runs}} USING (model_run_id)
    JOIN {{feature_values}} USING (patient_id, feature_name)
    JOIN codes USING (feature_name, feature_value)
)
SELECT shap_id, model_type, patient_id, feature_name,
       (dense_rank() OVER (PARTITION BY model_type ORDER BY size DESC, feature_name))::INT AS feature_rank, shap_value,
       color_value
FROM points
