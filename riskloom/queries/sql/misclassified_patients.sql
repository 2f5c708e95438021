-- The wrong predictions of the latest runs, per patient.
SELECT patient_id, if(true_label = 1, 'false negative', 'false positive') AS outcome, n_models,
       count(*)::INT AS n_wrong,
       list(model_type ORDER BY model_type) AS wrong_models,
       first(model_type ORDER BY abs(predicted_probability - true_label) DESC, model_type) AS worst_model,
       first(predicted_probability ORDER BY abs(predicted_probability - true_label) DESC) AS worst_probability,
       n_wrong = n_models AS all_wrong
FROM (
    SELECT *, (count(*) OVER (PARTITION BY patient_id))::INT AS n_models
    FROM {{latest_predictions}}
    WHERE model_type <> 'dummy'
)
WHERE predicted_class <> true_label
GROUP BY patient_id, true_label, n_models
