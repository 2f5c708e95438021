-- Each raw value once for every issue that it has.
WITH issues AS (
    SELECT *, unnest([
        CASE WHEN raw_text = '?' THEN 'missing' WHEN number IS NULL THEN 'not_a_number' END,
        CASE WHEN is_unknown_code AND column_name NOT IN ('ca', 'thal') THEN 'unexpected_category' END,
        CASE WHEN is_misspelled AND number IS NOT NULL THEN 'unexpected_value' END,
        CASE WHEN is_out_of_range THEN 'out_of_range' END,
        CASE WHEN is_outlier THEN 'outlier_iqr' END
    ]) AS issue
    FROM {{fenced_raw_values}}
)
SELECT patient_id, site_code, column_name, issue, raw_text,
       (CASE issue WHEN 'out_of_range' THEN low WHEN 'outlier_iqr' THEN lower_fence END)::DOUBLE AS lower_bound,
       (CASE issue WHEN 'out_of_range' THEN high WHEN 'outlier_iqr' THEN upper_fence END)::DOUBLE AS upper_bound
FROM issues
WHERE issue IS NOT NULL
