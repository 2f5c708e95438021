-- Each run against its predecessor.
WITH p AS {{current_predictions}},
pairs AS (
    SELECT model_run_id, model_type, count(*) AS n, lag(model_run_id) OVER w AS previous_run_id,
           lag(n) OVER w AS n_previous
    FROM p JOIN model_runs USING (model_run_id)
    GROUP BY model_run_id, model_type
    WINDOW w AS (PARTITION BY model_type ORDER BY model_run_id)
    QUALIFY previous_run_id IS NOT NULL
)
SELECT pairs.model_run_id, model_type, previous_run_id, count(earlier.patient_id) AS n_common,
       n - n_common AS n_added, n_previous - n_common AS n_dropped,
       count(*) FILTER (earlier.predicted_class = 0 AND later.predicted_class = 1) AS n_newly_flagged,
       count(*) FILTER (earlier.predicted_class = 1 AND later.predicted_class = 0) AS n_cleared,
       avg(abs(later.predicted_probability - earlier.predicted_probability)) AS mean_abs_change,
       max(abs(later.predicted_probability - earlier.predicted_probability))::DECIMAL(7, 6) AS max_abs_change
FROM pairs
JOIN p AS later ON later.model_run_id = pairs.model_run_id
LEFT JOIN p AS earlier ON earlier.model_run_id = previous_run_id AND earlier.patient_id = later.patient_id
GROUP BY pairs.model_run_id, model_type, previous_run_id, n, n_previous
