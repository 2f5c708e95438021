-- Each delivered line once, with its pieces. A blank line has none.
SELECT file_name, line_no, site_code, sent_at, line_text, count(*) AS deliveries,
       CASE WHEN trim(line_text, ' ') <> '' THEN string_split(line_text, ',') END AS pieces
FROM source_lines
GROUP BY ALL
