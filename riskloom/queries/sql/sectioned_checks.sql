-- The stored checks with their section of the report.
SELECT *, run_timestamp = max(run_timestamp) OVER () AS is_latest,
       list_position(['row_count', 'duplicate_rows', 'missing_count', 'unexpected_category', 'unexpected_value',
                      'out_of_range', 'outlier_iqr'], check_type) AS section_no
FROM quality_checks
