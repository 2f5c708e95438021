-- Each fold's statistics over the other folds.
WITH v AS {{folded_feature_values}},
training AS (
    SELECT folds.fold, feature_name, x, CASE WHEN x IS NULL THEN feature_value END AS level,
           count(*) OVER (PARTITION BY folds.fold, feature_name, feature_value) AS frequency
    FROM (SELECT DISTINCT fold FROM v) AS folds JOIN v ON v.fold <> folds.fold
)
SELECT fold, feature_name, count(*) AS n_train, median(x) AS median_value, avg(x) AS mean_value,
       if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value, first(level ORDER BY frequency DESC, level) AS mode_level,
       list(DISTINCT level ORDER BY level) FILTER (level IS NOT NULL) AS levels
FROM training
GROUP BY fold, feature_name
