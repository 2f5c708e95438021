-- The winner of each of the two rules.
SELECT 'pooled' AS rule, model_type, model_run_id, roc_auc FROM {{best_pooled_model}}
UNION ALL
SELECT 'mean_of_folds', model_type, model_run_id, mean_fold_auc FROM {{evaluate_models}} WHERE is_best
