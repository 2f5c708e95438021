-- Discrimination and calibration per model and site.
WITH scored AS (
    SELECT true_label, predicted_probability, (predicted_probability >= 0.5)::INT AS predicted_class,
           {'model_type': model_type, 'site_code': site_code} AS unit
    FROM {{latest_predictions}} JOIN patient_records USING (patient_id)
    WHERE model_type <> 'dummy'
)
SELECT unit.*, n, roc_auc, recall AS recall_at_half, brier_score, mean_probability, prevalence
FROM {{group_metrics}}
WHERE n >= 10 AND roc_auc IS NOT NULL
