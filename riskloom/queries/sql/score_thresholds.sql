-- Each distinct score of a latest run as a threshold.
SELECT model_type, predicted_probability AS score, sum(true_label) AS positives, sum(1 - true_label) AS negatives,
       sum(positives) OVER falling AS tp, sum(negatives) OVER falling AS fp,
       sum(positives) OVER (PARTITION BY model_type) AS all_positives,
       sum(negatives) OVER (PARTITION BY model_type) AS all_negatives
FROM {{latest_predictions}}
GROUP BY model_type, predicted_probability
WINDOW falling AS (PARTITION BY model_type ORDER BY predicted_probability DESC)
QUALIFY all_positives > 0 AND all_negatives > 0
