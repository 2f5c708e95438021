-- The grid rows that answer each request.
SELECT model_type, coalesce('near_' || wish, 'recall_0.85') AS request, threshold, tp, fp, tn, fn, accuracy, precision,
       recall, f1
FROM (SELECT *, unnest(['0.12', '0.325', '0.5', '0.99', NULL]) AS wish FROM {{threshold_counts}})
WHERE wish IS NOT NULL OR recall >= 0.85
QUALIFY row_number() OVER (
    PARTITION BY model_type, wish ORDER BY abs(threshold - coalesce(wish::DECIMAL(4, 3), 1)), threshold
) = 1
