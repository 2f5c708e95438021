-- The glossary's labels for single values.
SELECT feature_name, unnest(value_labels, recursive := true) FROM feature_glossary
