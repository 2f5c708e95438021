-- One row per submission and feature, with the given value as text.
SELECT submission_id, patient_id, examined_at, feature_name, given
FROM (
    SELECT DISTINCT submission_id, patient_id, examined_at,
           COLUMNS(* EXCLUDE (submission_id, patient_id, examined_at))::VARCHAR
    FROM incoming_patients
) UNPIVOT INCLUDE NULLS (
    given FOR feature_name IN (age, trestbps, chol, thalach, oldpeak, ca, fbs, exang, sex, cp, restecg, slope, thal)
)
