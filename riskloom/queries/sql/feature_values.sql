-- One row per patient and feature, with the value as text.
SELECT patient_id, target_binary, feature_name, feature_value
FROM (SELECT patient_id, target_binary, COLUMNS(* EXCLUDE (patient_id, target_binary))::VARCHAR FROM patient_records)
UNPIVOT (feature_value FOR feature_name IN (age, trestbps, chol, thalach, oldpeak, ca, fbs, exang, sex, cp, restecg,
    slope, thal))
