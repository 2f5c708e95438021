-- The size of each extract.
SELECT 'cohort_cleaned' AS extract_name, count(*) AS row_count, 20 AS column_count FROM patient_records
UNION ALL SELECT 'model_metrics_aggregate', count(*), 3 FROM {{latest_run_metrics}} WHERE fold IS NULL
UNION ALL SELECT 'model_metrics_per_fold', count(fold), 4 FROM {{latest_run_metrics}}
UNION ALL SELECT 'predictions', count(*), 18 FROM {{predictions_extract}}
UNION ALL SELECT 'model_curves', count(*), 4 FROM {{model_curves}}
UNION ALL SELECT 'threshold_grid', count(*), 10 FROM {{best_model_threshold_grid}}
UNION ALL SELECT 'shap_global', count(*), 4 FROM {{global_importance}}
UNION ALL SELECT 'shap_patient', count(*), 11 FROM {{attributions_extract}}
