-- The steps of each run's two example patients.
WITH examples AS (
    SELECT model_run_id, patient_id, predicted_probability,
           if(predicted_class = 1, 'true positive', 'false negative') AS outcome
    FROM model_predictions JOIN model_runs USING (model_run_id)
    SEMI JOIN patient_attributions USING (model_run_id, patient_id)
    WHERE true_label = 1
    QUALIFY row_number() OVER (PARTITION BY model_run_id, predicted_class ORDER BY predicted_probability DESC,
        patient_id) = 1
), steps AS (
    SELECT *, (SELECT avg(target_binary) FROM patient_records) AS base_value,
           least(10, row_number() OVER (PARTITION BY model_run_id, outcome ORDER BY abs(shap_value) DESC,
               feature_name))::INT AS step_no
    FROM examples JOIN {{current_attributions}} USING (model_run_id, patient_id)
)
SELECT model_run_id, outcome, step_no, patient_id, predicted_probability,
       if(step_no = 10, 'other', min(feature_name)) AS feature_name, count(*)::INT AS n_features,
       sum(shap_value)::DOUBLE AS shap_value, base_value,
       base_value + sum(sum(shap_value)) OVER (PARTITION BY model_run_id, outcome ORDER BY step_no) AS running_total
FROM steps
GROUP BY model_run_id, outcome, step_no, patient_id, predicted_probability, base_value
