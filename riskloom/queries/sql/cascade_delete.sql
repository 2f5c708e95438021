-- The rows that withdrawing site_001 and the runs before July 2024 leaves.
WITH patients AS (SELECT patient_id, site_code <> 'site_001' AS stays FROM patient_records),
runs AS (SELECT model_run_id, run_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS stays FROM model_runs),
children AS (
    SELECT 'model_predictions' AS table_name, model_run_id, patient_id FROM model_predictions
    UNION ALL
    SELECT 'patient_attributions', model_run_id, patient_id FROM patient_attributions
), fates(table_name, model_run_id, stays) AS (
    SELECT 'patient_records', NULL, stays FROM patients
    UNION ALL
    SELECT 'model_runs', model_run_id, stays FROM runs
    UNION ALL
    SELECT table_name, model_run_id, patients.stays AND runs.stays
    FROM children LEFT JOIN patients USING (patient_id) LEFT JOIN runs USING (model_run_id)
)
SELECT table_name, model_run_id, count(*) AS rows_before,
       count(*) FILTER (stays IS NOT TRUE) AS rows_deleted, count(*) FILTER (stays) AS rows_after
FROM fates
GROUP BY ALL
