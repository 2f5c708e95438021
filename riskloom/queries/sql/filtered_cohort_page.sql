-- The scatter points of three sub-cohorts, with their histogram bins and outlier flags.
WITH members AS (
    SELECT patient_id, age, sex, cp, unnest([
        'all',
        if(sex = 'female' AND age BETWEEN 55 AND 75, 'women_55_75', NULL),
        if(cp IN ('typical_angina', 'atypical_angina') AND age BETWEEN 40 AND 60, 'angina_40_60', NULL)]) AS filter_name
    FROM patient_records
), points AS (
    SELECT *, (10 * (x - min(x) OVER feature))::BIGINT AS tenths,
           (10 * (max(x) OVER feature - min(x) OVER feature))::BIGINT AS span,
           quantile_cont(x, 0.25) OVER class AS a, quantile_cont(x, 0.75) OVER class AS b
    FROM members JOIN {{measurements}} USING (patient_id)
    WHERE filter_name IS NOT NULL
    WINDOW feature AS (PARTITION BY filter_name, feature_name),
           class AS (PARTITION BY filter_name, feature_name, target_binary)
)
SELECT filter_name, patient_id, feature_name, x::DOUBLE AS feature_value, age, sex, cp,
       if(target_binary = 0, 'no disease', 'disease') AS target_label,
       if(span = 0, 1, least(30 * tenths // span + 1, 30))::INT AS bin_no,
       count(*) OVER (PARTITION BY filter_name, feature_name, target_binary, bin_no) AS bin_count,
       x NOT BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a) AS is_outlier
FROM points
