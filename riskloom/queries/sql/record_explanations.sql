-- Each explained patient's page.
SELECT model_type, patient_id, predicted_probability,
       round_even((predicted_probability * 1000000)::INT / 10000, 0)::INT || '%' AS risk_text,
       (predicted_class = true_label)::VARCHAR || if(predicted_class = 1, ' positive', ' negative') AS outcome,
       list(
           if(shap_value > 0, '▲', '▼') || '  ' || coalesce(feature_label, feature_name) || ': '
               || coalesce(value_label, feature_value || ' ' || unit_text, feature_value, '')
           ORDER BY abs(shap_value) DESC, feature_name
       ) AS driver_lines
FROM {{current_attributions}}
JOIN {{current_predictions}} USING (model_run_id, patient_id)
JOIN {{latest_runs}} USING (model_run_id)
LEFT JOIN feature_glossary USING (feature_name)
LEFT JOIN {{value_labels}} USING (feature_name, feature_value)
GROUP BY ALL
