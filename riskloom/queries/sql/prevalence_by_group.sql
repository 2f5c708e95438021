-- Prevalence in five groupings of the cohort.
WITH memberships AS (
    SELECT c.target_binary, unnest(['all', 'sex', 'age_band', 'cp', 'site_code']) AS group_type,
           unnest(['all', c.sex, age_band, c.cp, site_code]) AS group_name
    FROM {{cohort_extract}} AS c JOIN patient_records USING (patient_id)
)
SELECT group_type, group_name, count(*) AS n, sum(target_binary)::BIGINT AS n_disease, n - n_disease AS n_no_disease,
       n_disease / n AS prevalence, n / (SELECT count(*) FROM patient_records) AS cohort_share,
       row_number() OVER (PARTITION BY group_type ORDER BY prevalence DESC, group_name) = 1 AS is_highest
FROM memberships
WHERE group_name IS NOT NULL
GROUP BY group_type, group_name
