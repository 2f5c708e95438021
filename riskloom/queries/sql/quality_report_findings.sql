-- The rows of the quality report, without the wording of their next step.
SELECT check_id, section_no, check_type, if(column_name = '__table__', 'Table', '`' || column_name || '`') AS label,
       trunc(check_value)::BIGINT || ' '
           || ['records', 'duplicates', 'missing', 'unexpected', 'unexpected', 'out of range', 'flagged'][section_no]
           || if(section_no > 3, ' (' || coalesce(check_detail, '') || ')', '') AS result,
       if(passed = 0, 'Failed', 'Passed') AS status,
       CASE WHEN section_no = 3 AND column_name IN (SELECT column_name FROM {{imputed_patients}}) THEN 'imputed'
            WHEN section_no = 7 THEN if(check_value > 0, 'retained', 'none')
            ELSE if(passed = 0, 'review', 'none') END AS action_kind
FROM {{sectioned_checks}}
WHERE is_latest AND section_no IS NOT NULL
