-- The kept records, filled in from the delivery itself.
WITH kept AS {{kept_records}}
SELECT * REPLACE (
    coalesce(ca, (SELECT trunc(median(ca))::INT FROM kept)) AS ca,
    coalesce(thal, (
        SELECT thal FROM kept WHERE thal IS NOT NULL GROUP BY thal
        ORDER BY count(*) DESC, list_position(['normal', 'fixed_defect', 'reversable_defect'], thal) LIMIT 1
    )) AS thal
)
FROM kept
