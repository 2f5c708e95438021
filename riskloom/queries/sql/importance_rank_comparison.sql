-- The linear and the forest rank of each feature.
SELECT feature_name, coalesce(feature_label, feature_name) AS display_name,
       max(rank_position) FILTER (model_type = 'logistic_regression') AS linear_rank,
       max(rank_position) FILTER (model_type = 'random_forest') AS forest_rank,
       forest_rank - linear_rank AS rank_change, (linear_rank <= 3 AND forest_rank <= 3) IS TRUE AS top_three_in_both
FROM {{global_importance}} LEFT JOIN feature_glossary USING (feature_name)
WHERE model_type IN ('logistic_regression', 'random_forest')
GROUP BY feature_name, feature_label
