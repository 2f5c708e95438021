-- What became of the lines of each file.
SELECT file_name, count(*) AS n_lines, sum(deliveries - 1)::BIGINT AS n_repeats,
       count(*) FILTER (pieces IS NULL) AS n_blank,
       count(*) FILTER (len(pieces) < 14) AS n_short,
       count(*) FILTER (len(pieces) > 14) AS n_long,
       count(*) FILTER (len(pieces) = 14) AS n_accepted,
       count(*) FILTER (len(pieces) = 14 AND list_contains(pieces, '?')) AS n_with_marker,
       max(coalesce(length(line_text), 0))::INT AS longest_line
FROM {{delivered_lines}}
GROUP BY file_name
