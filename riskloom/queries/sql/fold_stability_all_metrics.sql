-- Box statistics of all metrics across the folds of the latest runs.
WITH folds AS (
    SELECT model_type, metric_name, metric_value AS x,
           quantile_cont(x, 0.25) OVER metric AS a, quantile_cont(x, 0.75) OVER metric AS b,
           round(greatest(a - x, x - b) - 1.5 * (b - a), 12) <= 0 AS is_inside
    FROM {{latest_run_metrics}}
    WHERE fold IS NOT NULL
    WINDOW metric AS (PARTITION BY model_type, metric_name)
)
SELECT model_type, metric_name, count(*)::INT AS n_folds, avg(x) AS mean_value,
       max(a) AS q1, median(x) AS median_value, max(b) AS q3,
       min(x) FILTER (is_inside) AS whisker_low, max(x) FILTER (is_inside) AS whisker_high,
       (count(*) FILTER (NOT is_inside))::INT AS n_outliers,
       (row_number() OVER (PARTITION BY metric_name ORDER BY round(median_value, 12), model_type))::INT AS median_order
FROM folds
GROUP BY model_type, metric_name
