-- The score of each patient's most recent submission.
WITH recent AS (
    SELECT * FROM {{submitted_values}}
    QUALIFY rank() OVER (PARTITION BY patient_id ORDER BY examined_at DESC, submission_id DESC) = 1
), scored AS (
    SELECT patient_id, submission_id, examined_at,
           (count(DISTINCT feature_name) FILTER (given IS NULL))::INT AS n_imputed,
           sum(weight / spread * (
               coalesce(if(term_kind = 'numeric', try_cast(given AS DOUBLE), (given = level_name)::INT),
                   fill_value) - center
           )) + (SELECT coalesce(sum(weight * (1 - center) / spread), 0)
               FROM linear_terms WHERE term_kind = 'intercept') AS log_odds
    FROM recent LEFT JOIN linear_terms USING (feature_name)
    GROUP BY patient_id, submission_id, examined_at
)
SELECT patient_id, submission_id, examined_at, 1 / (1 + exp(-log_odds)) AS predicted_probability,
       (predicted_probability >= 0.5)::INT AS predicted_class, n_imputed
FROM scored
