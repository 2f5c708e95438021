-- The kept records, filled in from the cohort's own measured values.
SELECT * EXCLUDE (created_at) REPLACE (
    coalesce(ca, (SELECT trunc(median(ca))::INT FROM patient_records WHERE ca_was_imputed = 0)) AS ca,
    coalesce(thal, (
        SELECT thal FROM patient_records WHERE thal_was_imputed = 0 GROUP BY thal
        ORDER BY count(*) DESC, list_position(['normal', 'fixed_defect', 'reversable_defect'], thal) LIMIT 1
    )) AS thal
)
FROM {{kept_records}}
