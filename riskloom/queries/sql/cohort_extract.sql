-- The cohort with its class label and age band.
SELECT * EXCLUDE (site_code, created_at), if(target_binary = 1, 'disease', 'no disease') AS target_label,
       CASE WHEN age <= 0 THEN NULL WHEN age < 40 THEN '<40' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
            WHEN age < 70 THEN '60-69' WHEN age <= 120 THEN '70+' END AS age_band
FROM patient_records
