-- Both classes in 30 bins per measurement.
WITH m AS {{measurements}},
bins AS (
    SELECT feature_name, min(x) AS low, max(x) - min(x) AS span,
           unnest(range(1, if(max(x) > min(x), 31, 2)))::INT AS bin_no
    FROM m
    GROUP BY feature_name
)
SELECT bins.feature_name, bin_no, low + span * (bin_no - 1) / 30 AS bin_from, low + span * bin_no / 30 AS bin_to,
       count(*) FILTER (target_binary = 0) AS no_disease, count(*) FILTER (target_binary = 1) AS disease
FROM bins LEFT JOIN m
    ON m.feature_name = bins.feature_name AND (x - low) * 30 >= span * (bin_no - 1)
   AND ((x - low) * 30 < span * bin_no OR bin_no = 30 OR span = 0)
GROUP BY ALL
