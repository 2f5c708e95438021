-- Every feature in file order with its glossary entry.
SELECT feature_name, feature_no::INT AS feature_no, coalesce(feature_label, feature_name) AS display_name, help_text
FROM unnest(['age', 'sex', 'cp', 'trestbps', 'chol', 'fbs', 'restecg', 'thalach', 'exang', 'oldpeak', 'slope', 'ca', 'thal'])
     WITH ORDINALITY AS features(feature_name, feature_no)
LEFT JOIN feature_glossary USING (feature_name)
