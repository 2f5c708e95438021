-- The filled-in values per site.
SELECT site_code, column_name, method, count(*) AS n_patients, sum(flag)::BIGINT AS n_imputed,
       avg(flag) AS imputed_share,
       coalesce(list(patient_id ORDER BY patient_id) FILTER (flag = 1), []) AS patient_ids,
       (sum(sum(flag)) OVER (PARTITION BY column_name))::BIGINT AS total_imputed
FROM {{imputation_flags}}
GROUP BY site_code, column_name, method
