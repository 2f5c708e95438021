-- The latest contributions with their predictions.
SELECT shap_id, model_type, patient_id, feature_name, feature_value, shap_value,
       ['decreases risk', 'neutral', 'increases risk'][sign(shap_value) + 2] AS direction,
       predicted_class, predicted_probability, true_label,
       if(predicted_class = 1, 'disease', 'no disease') AS predicted_label,
       if(true_label = 1, 'disease', 'no disease') AS true_label_str,
       (row_number() OVER (
           PARTITION BY model_type, patient_id ORDER BY abs(shap_value) DESC, feature_name, shap_id
       ))::INT AS impact_order
FROM patient_attributions
JOIN {{current_predictions}} USING (model_run_id, patient_id)
JOIN {{latest_runs}} USING (model_run_id)
