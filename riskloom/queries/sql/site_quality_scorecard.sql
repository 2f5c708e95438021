-- Each site's measurements against its own quartiles.
WITH v AS (
    SELECT *, quantile_cont(number, 0.25) OVER site AS a, quantile_cont(number, 0.75) OVER site AS b
    FROM {{raw_values}}
    WHERE low IS NOT NULL
    WINDOW site AS (PARTITION BY site_code, column_name)
)
SELECT site_code, column_name, count(*) AS n_rows, count(*) FILTER (raw_text = '?') AS n_missing,
       count(number) AS n_numbers, count(*) FILTER (is_out_of_range) AS n_out_of_range,
       max(a)::DOUBLE AS q1, max(b)::DOUBLE AS q3,
       count(*) FILTER (number < a - 1.5 * (b - a) OR number > b + 1.5 * (b - a)) AS n_outliers
FROM v
GROUP BY site_code, column_name
