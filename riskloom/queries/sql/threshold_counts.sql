-- Confusion counts and rates of the latest runs at 19 thresholds.
SELECT model_type, threshold,
       count(*) FILTER (true_label = 1 AND predicted_probability >= threshold) AS tp,
       count(*) FILTER (true_label = 0 AND predicted_probability >= threshold) AS fp,
       count(*) FILTER (true_label = 0 AND predicted_probability < threshold) AS tn,
       count(*) FILTER (true_label = 1 AND predicted_probability < threshold) AS fn,
       (tp + tn) / count(*) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS precision,
       if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1, if(fp = 0, 0, fp / (fp + tn)) AS false_positive_rate
FROM (SELECT *, (unnest(range(1, 20)) * 0.05)::DECIMAL(3, 2) AS threshold FROM {{latest_predictions}})
WHERE model_type <> 'dummy'
GROUP BY model_type, threshold
