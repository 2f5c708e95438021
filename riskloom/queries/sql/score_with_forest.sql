-- Each submission walked down every tree.
WITH RECURSIVE filled AS MATERIALIZED {{filled_submissions}},
walk(submission_id, patient_id, node_id) AS (
    SELECT submission_id, patient_id, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_depth = 0))
    FROM filled WHERE feature_name = 'age'
    UNION ALL
    SELECT submission_id, patient_id,
           if(if(node_kind = 'numeric', try_cast(feature_value AS DOUBLE) <= threshold, feature_value <> level_name),
               left_id, right_id)
    FROM walk JOIN tree_nodes USING (node_id) JOIN filled USING (submission_id, patient_id, feature_name)
    WHERE node_kind <> 'leaf'
)
SELECT submission_id, patient_id, avg(node_value) AS predicted_probability,
       (avg(node_value) >= 0.5)::INT AS predicted_class, (count(*) FILTER (node_value >= 0.5))::INT AS n_trees_positive
FROM walk JOIN tree_nodes USING (node_id)
WHERE node_kind = 'leaf'
GROUP BY submission_id, patient_id
