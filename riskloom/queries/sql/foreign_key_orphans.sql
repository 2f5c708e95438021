-- The child rows without a parent, per link.
WITH children AS (
    SELECT 'model_predictions' AS child_table, model_run_id, patient_id FROM model_predictions
    UNION ALL
    SELECT 'patient_attributions', model_run_id, patient_id FROM patient_attributions
), parents(parent_table, parent_key) AS (
    SELECT 'model_runs', [model_run_id] FROM model_runs
    UNION SELECT 'patient_records', [patient_id] FROM patient_records
    UNION SELECT 'model_predictions', [model_run_id, patient_id] FROM model_predictions
), links AS (
    SELECT child_table, unnest(['model_runs', 'patient_records', 'model_predictions']) AS parent_table,
           unnest([[model_run_id], [patient_id], [model_run_id, patient_id]]) AS child_key
    FROM children
)
SELECT child_table, links.parent_table, count(*) AS child_rows, count(*) - count(parent_key) AS orphan_rows,
       count(DISTINCT child_key) FILTER (parent_key IS NULL) AS orphan_keys, (orphan_rows = 0)::INT AS passed
FROM links LEFT JOIN parents ON parents.parent_table = links.parent_table AND parent_key = child_key
WHERE child_table <> links.parent_table
GROUP BY child_table, links.parent_table
