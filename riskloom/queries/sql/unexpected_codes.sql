-- The codes that the dictionary lacks.
SELECT column_name, code, count(*) AS n_rows, count(DISTINCT site_code) AS n_sites,
       min(patient_id) AS first_patient_id, min(created_at) AS first_seen
FROM {{raw_values}}
WHERE is_unknown_code
GROUP BY column_name, code
