-- The first explained patient of each latest run and outcome, feature by feature.
WITH candidates AS (
    SELECT *, (predicted_class = true_label)::VARCHAR || if(predicted_class = 1, ' positive', ' negative') AS outcome
    FROM {{current_predictions}} JOIN {{latest_runs}} USING (model_run_id)
    SEMI JOIN patient_records USING (patient_id)
    SEMI JOIN patient_attributions USING (model_run_id, patient_id)
), chosen AS (
    SELECT *, count(*) OVER choice AS n_matching
    FROM candidates
    JOIN unnest(['any', 'true positive', 'false negative', 'false positive']) AS filters(outcome_filter)
      ON outcome_filter IN ('any', outcome)
    WINDOW choice AS (PARTITION BY model_type, outcome_filter)
    QUALIFY patient_id = min(patient_id) OVER choice
)
SELECT model_type, outcome_filter, feature_name, n_matching, patient_id, outcome, predicted_probability,
       display_name, value_text, help_text, shap_value,
       if(shap_value IS NULL, NULL, row_number() OVER (
           PARTITION BY model_type, outcome_filter ORDER BY abs(shap_value) DESC, feature_name))::INT AS impact_order,
       coalesce(shap_value <> 0, false) AND row_number() OVER (
           PARTITION BY model_type, outcome_filter, shap_value > 0
           ORDER BY abs(shap_value) DESC, feature_name) <= 3 AS is_top_driver
FROM chosen
JOIN {{plain_language_records}} USING (patient_id)
LEFT JOIN feature_glossary USING (feature_name)
LEFT JOIN {{current_attributions}} USING (model_run_id, patient_id, feature_name)
