-- The accepted lines, numbered by position.
SELECT row_number() OVER (ORDER BY file_name, line_no) AS patient_id,
       * EXCLUDE (sent_at, status, n_fields, rejected_text)
FROM {{stream_load_lines}}
WHERE status = 'accepted'
