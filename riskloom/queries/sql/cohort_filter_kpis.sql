-- The headline numbers for each combination of the three filters.
WITH ages(age_pick, age_from, age_to) AS (
    SELECT 'all', min(age), max(age) FROM patient_records
    UNION ALL VALUES ('40-60', 40, 60), ('55-75', 55, 75), ('105-115', 105, 115)
), picks AS (
    SELECT *, unnest(['all', 'typical_angina', 'atypical_angina', 'non_anginal_pain', 'asymptomatic',
               'any_angina']) AS cp_pick
    FROM (SELECT *, unnest(['all', 'male', 'female']) AS sex_pick FROM ages)
)
SELECT sex_pick, cp_pick, age_pick, age_from, age_to, count(patient_id) AS n,
       (SELECT count(*) FROM patient_records) AS n_total, count(*) FILTER (target_binary = 1) AS n_disease,
       avg(target_binary) AS prevalence, trunc(median(age))::INT AS median_age, trunc(median(chol))::INT AS median_chol
FROM picks LEFT JOIN patient_records
    ON sex_pick IN ('all', sex) AND age BETWEEN age_from AND age_to
   AND (cp_pick IN ('all', cp) OR cp_pick = 'any_angina' AND cp IN ('typical_angina', 'atypical_angina'))
GROUP BY sex_pick, cp_pick, age_pick, age_from, age_to
