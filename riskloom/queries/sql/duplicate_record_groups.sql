-- Raw records that have a copy.
SELECT patient_id, site_code, min(patient_id) OVER copies AS first_patient_id,
       row_number() OVER (copies ORDER BY patient_id) AS copy_no,
       count(*) OVER copies AS group_size, count(DISTINCT site_code) OVER copies AS n_sites
FROM raw_records
WINDOW copies AS (PARTITION BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal,
    num)
QUALIFY group_size > 1
