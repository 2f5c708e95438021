-- The value and verdict of each of the 35 checks, without their wording.
WITH v AS {{fenced_raw_values}},
checks(column_name, check_type, check_value) AS (
    SELECT '__table__', 'row_count', count(*) FROM raw_records
    UNION ALL
    SELECT '__table__', 'duplicate_rows',
           count(*) - (SELECT count(*)
               FROM (SELECT DISTINCT * EXCLUDE (patient_id, site_code, created_at) FROM raw_records))
    FROM raw_records
    UNION ALL
    SELECT column_name, 'missing_count', count(*) FILTER (raw_text = '?') FROM v GROUP BY 1
    UNION ALL
    SELECT column_name, 'unexpected_category', count(DISTINCT code) FILTER (is_unknown_code)
    FROM v WHERE codes IS NOT NULL AND column_name NOT IN ('ca', 'thal') GROUP BY 1
    UNION ALL
    SELECT column_name, 'unexpected_value', count(*) FILTER (is_misspelled)
    FROM v WHERE column_name IN ('ca', 'thal') GROUP BY 1
    UNION ALL
    SELECT column_name, 'out_of_range', count(*) FILTER (is_out_of_range) FROM v WHERE low IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT column_name, 'outlier_iqr', count(*) FILTER (is_outlier) FROM v WHERE low IS NOT NULL GROUP BY 1
)
SELECT *, (check_type IN ('missing_count', 'outlier_iqr') OR check_value = if(check_type = 'row_count', 303,
           0))::INT AS passed
FROM checks
