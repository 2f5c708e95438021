WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines WHERE content <> ''
), runs AS (
    SELECT doc_id, place AS first_line, content, lead(place) OVER down AS last_line, lead(content) OVER down AS next_content
    FROM filled
    WINDOW down AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, first_line, last_line FROM runs
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, next_content ORDER BY doc_id, first_line) > 1
    UNION ALL
    SELECT doc_id, place, place FROM filled
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS place, true AS gone FROM later
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_lines_removed,
       CASE WHEN count(line) > 0
            THEN sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '')) END AS kept_sha256
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
