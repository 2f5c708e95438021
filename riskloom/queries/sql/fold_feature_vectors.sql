-- Each patient encoded with the statistics of their fold.
WITH encoded AS (
    SELECT patient_id, fold, map(list(feature_name), list((x - mean_value) / scale_value)) AS z,
           flatten(list([(level = feature_value)::INT FOR level IN levels]
               ORDER BY place) FILTER (x IS NULL)) AS one_hot,
           list('cat__' || feature_name || '_' || feature_value ORDER BY place)
               FILTER (list_contains(levels, feature_value)) AS active_terms
    FROM (SELECT *, list_position(['sex', 'cp', 'restecg', 'slope', 'thal'], feature_name) AS place
        FROM {{folded_feature_values}})
    JOIN {{fold_feature_stats}} USING (fold, feature_name)
    GROUP BY patient_id, fold
)
SELECT patient_id, fold, z['age'] AS z_age, z['trestbps'] AS z_trestbps, z['chol'] AS z_chol, z['thalach'] AS z_thalach,
       z['oldpeak'] AS z_oldpeak, z['ca'] AS z_ca, z['fbs'] AS z_fbs, z['exang'] AS z_exang,
       one_hot, coalesce(active_terms, []) AS active_terms
FROM encoded
