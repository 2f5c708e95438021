-- What each run id has stored.
WITH ids AS (
    SELECT model_run_id FROM model_runs
    UNION SELECT model_run_id FROM model_predictions
    UNION SELECT model_run_id FROM patient_attributions
)
SELECT model_run_id, model_type, git_sha, model_run_id IN (SELECT model_run_id FROM {{latest_runs}}) AS is_latest,
       count(prediction_id) AS n_predictions, count(DISTINCT fold) AS n_folds,
       count(prediction_id) - count(target_binary) AS n_withdrawn,
       count(*) FILTER (target_binary <> true_label) AS n_relabelled,
       (SELECT count(DISTINCT a.patient_id)
           FROM patient_attributions AS a WHERE a.model_run_id = ids.model_run_id) AS n_explained,
       CASE WHEN model_type IS NULL THEN 'unregistered' WHEN n_predictions = 0 THEN 'empty'
            WHEN n_folds < cv_folds THEN 'incomplete' ELSE 'complete' END AS status
FROM ids
LEFT JOIN model_runs USING (model_run_id)
LEFT JOIN model_predictions USING (model_run_id)
LEFT JOIN patient_records USING (patient_id)
GROUP BY ids.model_run_id, model_type, git_sha, cv_folds
