-- All metrics for each `unit` of a relation `scored`, which the surrounding statement defines.
SELECT unit, count(*) AS n,
       count(*) FILTER (true_label = 0 AND predicted_class = 0) AS tn,
       count(*) FILTER (true_label = 0 AND predicted_class = 1) AS fp,
       count(*) FILTER (true_label = 1 AND predicted_class = 0) AS fn,
       count(*) FILTER (true_label = 1 AND predicted_class = 1) AS tp,
       (tp + tn) / n AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
       (sum(mid_rank * true_label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
       coalesce(avg(precision_here) FILTER (true_label = 1), 0) AS pr_auc,
       avg(pow(predicted_probability::DOUBLE - true_label, 2)) AS brier_score,
       avg(predicted_probability::DOUBLE) AS mean_probability, avg(true_label) AS prevalence
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(true_label) OVER (PARTITION BY unit ORDER BY predicted_probability DESC) AS precision_here
    FROM scored
    WINDOW rising AS (PARTITION BY unit ORDER BY predicted_probability)
)
GROUP BY unit
