-- One row per raw record and field, with its number and the field's expectations.
WITH expectations(column_name, low, high, codes) AS (
    VALUES ('age', 18, 100, NULL), ('sex', NULL, NULL, [0, 1]), ('cp', NULL, NULL, [1, 2, 3, 4]),
           ('trestbps', 70, 220, NULL), ('chol', 80, 700, NULL), ('fbs', NULL, NULL, [0, 1]),
           ('restecg', NULL, NULL, [0, 1, 2]), ('thalach', 50, 230, NULL), ('exang', NULL, NULL, [0, 1]),
           ('oldpeak', 0, 7, NULL), ('slope', NULL, NULL, [1, 2, 3]), ('ca', NULL, NULL, [0, 1, 2, 3]),
           ('thal', NULL, NULL, [3, 6, 7]), ('num', NULL, NULL, [0, 1, 2, 3, 4])
), texts AS (
    SELECT *, CASE WHEN regexp_full_match(trim(raw_text, ' '), '[+-]?[0-9]{0,4}(\.[0-9]{0,6})?')
                    AND regexp_matches(raw_text, '[0-9]')
                   THEN try_cast(trim(raw_text, ' ') AS DECIMAL(18, 10)) END AS number
    FROM raw_records UNPIVOT INCLUDE NULLS (
        raw_text FOR column_name IN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca,
            thal, num)
    )
)
SELECT *, trunc(number)::INT AS code,
       NOT list_contains(codes, code) AS is_unknown_code,
       number < low OR number > high AS is_out_of_range,
       column_name IN ('ca', 'thal') AND raw_text IS DISTINCT FROM '?'
           AND NOT list_contains([known || '.0' FOR known IN codes], coalesce(raw_text, '')) AS is_misspelled
FROM texts JOIN expectations USING (column_name)
