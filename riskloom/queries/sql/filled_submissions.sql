-- One row per submission and feature, filled in from the cohort, with the cohort's statistics.
WITH cohort AS (
    SELECT *, try_cast(feature_value AS DOUBLE) AS x,
           count(*) OVER (PARTITION BY feature_name, feature_value) AS frequency
    FROM {{feature_values}}
), stats AS (
    SELECT feature_name, avg(x) AS mean_value, if(min(x) = max(x), 1, stddev_pop(x)) AS scale_value,
           coalesce(median(x)::VARCHAR, first(feature_value ORDER BY frequency DESC, feature_value)) AS fill,
           list(DISTINCT feature_value ORDER BY feature_value) FILTER (x IS NULL) AS levels
    FROM cohort
    GROUP BY feature_name
)
SELECT *, coalesce(given, fill) AS feature_value FROM {{submitted_values}} JOIN stats USING (feature_name)
