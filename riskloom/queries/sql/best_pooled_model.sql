-- The model with the highest pooled ROC AUC, apart from the baseline.
SELECT * FROM {{latest_pooled_metrics}}
WHERE model_type <> 'dummy' AND roc_auc IS NOT NULL
ORDER BY roc_auc DESC, model_type
LIMIT 1
