-- The cleaned records.
SELECT * EXCLUDE (created_at) FROM {{cleaned_delivery}}
