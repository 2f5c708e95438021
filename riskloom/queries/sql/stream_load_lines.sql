-- Every line that is not blank, split into fields or quarantined whole.
WITH lines AS (
    SELECT *, CASE WHEN len(pieces) = 14 THEN [nullif(piece, '') FOR piece IN pieces] END AS f
    FROM {{delivered_lines}}
    WHERE pieces IS NOT NULL
)
SELECT file_name, line_no, site_code, sent_at,
       if(f IS NULL, 'quarantined', 'accepted') AS status, len(pieces)::INT AS n_fields,
       f[1] AS age, f[2] AS sex, f[3] AS cp, f[4] AS trestbps, f[5] AS chol, f[6] AS fbs, f[7] AS restecg,
       f[8] AS thalach, f[9] AS exang, f[10] AS oldpeak, f[11] AS slope, f[12] AS ca, f[13] AS thal, f[14] AS num,
       CASE WHEN f IS NULL THEN line_text END AS rejected_text
FROM lines
