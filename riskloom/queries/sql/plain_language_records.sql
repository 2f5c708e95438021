-- Every feature value in the glossary's words.
SELECT patient_id, feature_name, coalesce(feature_label, feature_name) AS display_name, feature_value,
       coalesce(value_label, feature_value || ' ' || unit_text, feature_value) AS value_text
FROM {{feature_values}}
LEFT JOIN feature_glossary USING (feature_name)
LEFT JOIN {{value_labels}} USING (feature_name, feature_value)
