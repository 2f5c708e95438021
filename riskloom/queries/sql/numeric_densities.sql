-- Gaussian kernel densities at 200 points per curve.
WITH samples AS (
    SELECT 'all' AS sex_group, feature_name, target_binary, x::DOUBLE AS x FROM {{measurements}}
    UNION ALL
    SELECT sex, 'age', target_binary, age FROM patient_records
), curves AS (
    SELECT sex_group, feature_name, target_binary, count(*) AS n,
           0.9 * stddev_samp(x) * pow(count(*), -0.2) AS bandwidth,
           min(x) AS low, max(x) AS high, unnest(range(1, 201))::INT AS point_no
    FROM samples
    GROUP BY sex_group, feature_name, target_binary
    HAVING min(x) < max(x)
), densities AS (
    SELECT sex_group, feature_name, target_binary, point_no, n, bandwidth, x_value,
           avg(exp(-pow((x_value - x) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, low - 3 * bandwidth + (high - low + 6 * bandwidth) * (point_no - 1) / 199 AS x_value FROM curves)
    JOIN samples USING (sex_group, feature_name, target_binary)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM densities
