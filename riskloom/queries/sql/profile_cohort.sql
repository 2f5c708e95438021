-- Each measurement by class.
SELECT feature_name, target_binary, target_label, classes.n, class_percent,
       avg(x::DOUBLE) AS mean_value, stddev_samp(x::DOUBLE) AS stddev_value, min(x::DOUBLE) AS min_value,
       median(x::DOUBLE) AS median_value, max(x::DOUBLE) AS max_value, correlation AS target_correlation
FROM {{measurements}}
JOIN {{class_distribution}} AS classes USING (target_binary)
JOIN {{correlation_matrix}} ON x_name = feature_name AND y_name = 'target_binary'
GROUP BY ALL
