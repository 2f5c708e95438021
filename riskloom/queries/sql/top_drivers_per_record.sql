-- The three strongest contributions in each direction.
SELECT model_run_id, patient_id, if(shap_value > 0, 'increases risk', 'decreases risk') AS direction,
       (row_number() OVER (
           PARTITION BY model_run_id, patient_id, direction ORDER BY abs(shap_value) DESC, feature_name
       ))::INT AS driver_rank,
       feature_name, feature_value, shap_value
FROM {{current_attributions}}
WHERE shap_value <> 0
QUALIFY driver_rank <= 3
