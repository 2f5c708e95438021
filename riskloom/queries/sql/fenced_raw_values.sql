-- The raw values with the outlier fences of their measurement.
WITH fences AS (
    SELECT column_name, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {{raw_values}}
    WHERE low IS NOT NULL
    GROUP BY column_name
)
SELECT *, number < lower_fence OR number > upper_fence AS is_outlier
FROM {{raw_values}} LEFT JOIN fences USING (column_name)
