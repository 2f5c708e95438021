-- The malformed lines with the reason.
SELECT file_name, line_no, site_code, sent_at, n_fields,
       if(n_fields < 14, 'too few fields', 'too many fields') AS reason, rejected_text
FROM {{stream_load_lines}}
WHERE status = 'quarantined'
