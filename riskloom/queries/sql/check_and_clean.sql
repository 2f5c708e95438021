-- What checking and cleaning the delivery stores.
SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS run_timestamp, 35::BIGINT AS checks_written,
       (SELECT count(*) FROM {{quality_check_results}} WHERE passed = 0) AS checks_failed,
       (SELECT count(*) + 35 FROM quality_checks AS q
           WHERE q.run_timestamp <> TIMESTAMPTZ '2026-01-01 00:00:00+00') AS history_rows,
       count(*) AS cleaned_rows, (SELECT count(*) FROM raw_records) - count(*) AS rejected_rows,
       count(*) FILTER (target_binary = 1) AS cleaned_positives,
       count(*) FILTER (ca_was_imputed = 1) AS ca_imputed, count(*) FILTER (thal_was_imputed = 1) AS thal_imputed
FROM {{kept_records}}
