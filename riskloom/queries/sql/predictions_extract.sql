-- The latest predictions with their patients.
SELECT model_type, patient_id, fold, predicted_class, predicted_probability, true_label,
       age, sex, cp, chol, thalach, oldpeak, ca, thal, target_binary,
       if(predicted_class = 1, 'disease', 'no disease') AS predicted_label,
       if(true_label = 1, 'disease', 'no disease') AS true_label_str,
       (predicted_class = true_label)::VARCHAR || if(predicted_class = 1, ' positive', ' negative') AS outcome
FROM {{current_predictions}} JOIN {{latest_runs}} USING (model_run_id) JOIN patient_records USING (patient_id)
