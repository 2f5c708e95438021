-- The violations of each rule.
WITH raw AS {{raw_values}},
incoming AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM incoming_patients) UNPIVOT INCLUDE NULLS (
        given FOR name IN (age, trestbps, chol, thalach, oldpeak, ca, fbs, exang, sex, cp, restecg, slope, thal)
    )
), labels(name, allowed) AS (
    VALUES ('sex', ['female', 'male']),
           ('cp', ['typical_angina', 'atypical_angina', 'non_anginal_pain', 'asymptomatic']),
           ('restecg', ['normal', 'st_t_abnormality', 'lv_hypertrophy']),
           ('slope', ['upsloping', 'flat', 'downsloping']),
           ('thal', ['normal', 'fixed_defect', 'reversable_defect'])
), findings(table_name, rule_name, column_names, rows_checked, violations) AS (
    SELECT 'raw_records', 'not_null', column_name, count(*), count(*) - count(raw_text) FROM raw GROUP BY 3
    UNION ALL
    SELECT 'raw_records', 'max_length', column_name, count(*), count(*) FILTER (length(raw_text) > 8)
    FROM raw WHERE column_name IN ('ca', 'thal') GROUP BY 3
    UNION ALL
    SELECT 'incoming_patients', 'not_null', name, count(*), count(*) - count(given) FROM incoming GROUP BY 3
    UNION ALL
    SELECT 'incoming_patients', 'allowed_label', name, count(*), count(*) FILTER (NOT list_contains(allowed, given))
    FROM incoming JOIN labels USING (name) GROUP BY 3
    UNION ALL
    SELECT 'raw_records', 'unique', 'patient_id', count(*), count(*) - count(DISTINCT patient_id) FROM raw_records
    UNION ALL
    SELECT 'incoming_patients', 'unique', 'patient_id', count(*), count(*) - count(DISTINCT patient_id)
    FROM incoming_patients
    UNION ALL
    SELECT 'model_predictions', 'unique', 'model_run_id,patient_id', count(*),
           count(*) - count(DISTINCT (model_run_id, patient_id))
    FROM model_predictions
    UNION ALL
    SELECT 'patient_attributions', 'unique', 'model_run_id,patient_id,feature_name', count(*),
           count(*) - count(DISTINCT (model_run_id, patient_id, feature_name))
    FROM patient_attributions
)
SELECT *, (violations = 0)::INT AS passed FROM findings
