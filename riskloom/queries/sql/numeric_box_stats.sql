-- Box plot statistics per measurement and class.
WITH boxes AS (
    SELECT feature_name, target_binary, quantile_cont(x, 0.25) AS a, quantile_cont(x, 0.75) AS b,
           a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS high
    FROM {{measurements}}
    GROUP BY feature_name, target_binary
)
SELECT feature_name, target_binary, count(*) AS n,
       max(a)::DOUBLE AS q1, median(x::DOUBLE) AS median_value, max(b)::DOUBLE AS q3,
       min(x::DOUBLE) FILTER (x >= low) AS whisker_low, max(x::DOUBLE) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM {{measurements}} JOIN boxes USING (feature_name, target_binary)
GROUP BY feature_name, target_binary
