-- One row per latest run, marking the best mean of the folds' ROC AUC.
WITH trapezoids AS (
    SELECT model_type, sum(area) AS pr_auc_trapezoid
    FROM (
        SELECT model_type, positives / all_positives
                   * (tp / (tp + fp) + lag(tp / (tp + fp), 1, 1)
                       OVER (PARTITION BY model_type ORDER BY score DESC)) / 2 AS area
        FROM {{score_thresholds}}
    )
    GROUP BY model_type
), folds AS (
    SELECT model_run_id, avg(roc_auc) AS mean_fold_auc FROM {{run_metrics}} WHERE fold IS NOT NULL GROUP BY model_run_id
)
SELECT model_type, model_run_id, n, tn, fp, fn, tp, roc_auc, pr_auc_trapezoid, brier_score, prevalence, mean_fold_auc,
       mean_fold_auc IS NOT NULL
           AND row_number() OVER (ORDER BY round(mean_fold_auc, 12) DESC NULLS LAST, model_type) = 1 AS is_best
FROM {{latest_pooled_metrics}} LEFT JOIN trapezoids USING (model_type) JOIN folds USING (model_run_id)
