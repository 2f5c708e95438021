-- The number of filled-in values per site.
SELECT * EXCLUDE (patient_ids) FROM {{imputation_audit}}
