-- Each submission encoded with the cohort's statistics.
WITH encoded AS (
    SELECT submission_id, patient_id,
           map(list(feature_name), list((try_cast(feature_value AS DOUBLE) - mean_value) / scale_value)) AS z,
           flatten(list(
               [(level = feature_value)::INT FOR level IN levels]
               ORDER BY list_position(['sex', 'cp', 'restecg', 'slope', 'thal'], feature_name)
           ) FILTER (levels IS NOT NULL)) AS one_hot,
           (count(*) FILTER (given IS NULL))::INT AS n_imputed,
           (count(*) FILTER (NOT list_contains(levels, feature_value)))::INT AS n_unknown
    FROM {{filled_submissions}}
    GROUP BY submission_id, patient_id
)
SELECT submission_id, patient_id, z['age'] AS z_age, z['trestbps'] AS z_trestbps, z['chol'] AS z_chol,
       z['thalach'] AS z_thalach, z['oldpeak'] AS z_oldpeak, z['ca'] AS z_ca, z['fbs'] AS z_fbs, z['exang'] AS z_exang,
       one_hot, n_imputed, n_unknown
FROM encoded
