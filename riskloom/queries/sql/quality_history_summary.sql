-- Passed and failed checks per batch and type.
SELECT run_timestamp, check_type, section_no, count(*) AS n_checks,
       count(*) FILTER (passed = 1) AS n_passed, count(*) FILTER (passed = 0) AS n_failed,
       coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (passed = 0), '') AS failed_columns,
       n_failed - lag(n_failed) OVER (PARTITION BY check_type ORDER BY run_timestamp) AS failed_change, is_latest
FROM {{sectioned_checks}}
GROUP BY run_timestamp, check_type, section_no, is_latest
