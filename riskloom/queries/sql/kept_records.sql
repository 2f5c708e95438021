-- The raw records that cleaning keeps, typed and decoded, with ca and thal not filled in yet.
WITH numbers AS (
    SELECT patient_id, site_code, created_at, map(list(column_name), list(code)) AS n,
           max(number * 10) FILTER (column_name = 'oldpeak') AS tenths,
           if(tenths - floor(tenths) = 0.5, 2 * round(tenths * 0.5), round(tenths)) * 0.1 AS oldpeak
    FROM {{raw_values}}
    GROUP BY patient_id, site_code, created_at
    HAVING count(*) FILTER (
        number IS NULL AND column_name NOT IN ('ca', 'thal')
        OR is_unknown_code AND column_name IN ('sex', 'cp', 'restecg', 'slope', 'thal')
        OR code < 0 AND column_name <> 'oldpeak'
    ) = 0
)
SELECT patient_id, site_code, n['age'] AS age, ['female', 'male'][n['sex'] + 1] AS sex,
       ['typical_angina', 'atypical_angina', 'non_anginal_pain', 'asymptomatic'][n['cp']] AS cp,
       n['trestbps'] AS trestbps, n['chol'] AS chol, n['fbs'] AS fbs,
       ['normal', 'st_t_abnormality', 'lv_hypertrophy'][n['restecg'] + 1] AS restecg,
       n['thalach'] AS thalach, n['exang'] AS exang, try_cast(oldpeak AS DECIMAL(3, 1)) AS oldpeak,
       ['upsloping', 'flat', 'downsloping'][n['slope']] AS slope, n['ca'] AS ca,
       MAP {3: 'normal', 6: 'fixed_defect', 7: 'reversable_defect'}[n['thal']] AS thal,
       n['num'] AS num, (n['num'] >= 1)::INT AS target_binary,
       (n['ca'] IS NULL)::INT AS ca_was_imputed, (n['thal'] IS NULL)::INT AS thal_was_imputed, created_at
FROM numbers
WHERE abs(numbers.oldpeak) < 100
