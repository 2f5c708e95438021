-- Each patient's two audit flags as rows.
SELECT patient_id, site_code, unnest(['ca', 'thal']) AS column_name, unnest(['median', 'mode']) AS method,
       unnest([ca_was_imputed, thal_was_imputed]) AS flag
FROM patient_records
